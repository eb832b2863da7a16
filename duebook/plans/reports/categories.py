"""Ledger totals and conformed labels for cost centers and financial categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.arrays import flatten_null_safe
from duebook.functions.money import null_as_zero, total
from duebook.functions.text import fold
from duebook.plans.reports.measures import AMOUNT_COLUMNS, aggregate_measures
from duebook.sources.tables import read_ledger, read_tables


def roll_up_categories(ledger: DataFrame) -> DataFrame:
    """Roll up company totals by category hierarchy: '1.02.03' also counts under '1.02' and '1'.

    Rows are pre-aggregated per category, so only the totals are exploded to ancestor nodes.
    """
    depths = F.sequence(F.lit(1), F.size(F.split("code", r"\.")))
    is_direct_category = F.col("node") == F.col("code")
    return (
        ledger.groupBy("company_id", "category_id")
        .agg(*aggregate_measures())
        .withColumn("code", F.coalesce(fold("category_id"), F.lit("")))
        .withColumn("depth", F.explode(depths))
        .withColumn("node", F.expr("substring_index(code, '.', depth)"))
        .groupBy("company_id", "node", "depth")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(F.when(is_direct_category, F.col("row_count")).otherwise(0)).alias(
                "own_rows"
            ),
            *(total(name).alias(name) for name in AMOUNT_COLUMNS),
        )
    )


def build_cube(ledger: DataFrame) -> DataFrame:
    """Compute totals for all eight grouping sets of cost center, category and due year.

    `rolled_up` is a bitmask of the omitted dimensions: 4, 2 and 1 respectively. Rows are
    pre-aggregated by dimensions and customer before the cube expands them eightfold.
    """
    dimensions = ["cost_center_id", "category_id", "due_year"]
    amounts = {
        **AMOUNT_COLUMNS,
        "additions": "addition_amount",
        "discounts": "discount_amount",
    }
    return (
        ledger.withColumn("due_year", F.year("due_date"))
        .groupBy(*dimensions, "customer_id")
        .agg(F.count("*").alias("rows"), *(total(c).alias(c) for c in amounts.values()))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("rows").alias("row_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            *(total(column).alias(name) for name, column in amounts.items()),
        )
        .select("rolled_up", *dimensions, "row_count", "customer_count", *amounts)
    )


def conform_labels(installments: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the most frequent name and distinct name count for each cost center and category."""
    installment_categories = installments.select(F.inline("receipts_categories"))
    movements = payments.select(F.inline(flatten_null_safe("receipts.bank_movements")))
    payment_categories = movements.select(F.inline("financial_categories"))
    cost_center_columns = ("cost_center_id", "cost_center_name")
    category_columns = ("financial_category_id", "financial_category_name")
    is_category = F.grouping("cost_center_id") == 1
    code = F.coalesce(
        F.nullif("cost_center_id", F.lit(-1)).cast("string"),
        fold("financial_category_id"),
    )
    name = F.nullif(
        F.coalesce("cost_center_name", "financial_category_name"), F.lit("")
    )
    name_counts = (
        installment_categories.unionByName(payment_categories)
        .groupingSets(
            [cost_center_columns, category_columns],
            *cost_center_columns,
            *category_columns,
        )
        .agg(
            F.when(is_category, "category").otherwise("cost_center").alias("kind"),
            F.count("*").alias("uses"),
        )
        .groupBy("kind", code.alias("code"), name.alias("name"))
        .agg(F.sum("uses").alias("uses"))
        .where(F.col("code") != "")
    )
    has_name = F.isnotnull("name")
    return name_counts.groupBy("kind", "code").agg(
        F.sum("uses").alias("use_count"),
        F.count("name").alias("name_count"),
        F.min_by("name", F.when(has_name, F.struct(-F.col("uses"), "name"))).alias(
            "label"
        ),
        null_as_zero(F.max(F.when(has_name, F.col("uses")))).alias("label_uses"),
    )


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger totals per company at every level of the category hierarchy."""
    return roll_up_categories(read_ledger(spark, data_dir))


def cost_center_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by cost center, category and due year, with all subtotals."""
    return build_cube(read_ledger(spark, data_dir))


def conformed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical name of each cost center and category, with counts that show conflicts."""
    return conform_labels(
        *read_tables(spark, data_dir, "installment_feed", "payment_feed")
    )
