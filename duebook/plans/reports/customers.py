"""Customer master data and entity resolution across customer ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.text import bare_tax_id, is_blank, name_letters
from duebook.operators.components import find_connected_components
from duebook.operators.joins import skew_join
from duebook.operators.similarity import find_similar_pairs
from duebook.operators.union import union_all
from duebook.plans.latest import ARRIVAL_ORDER
from duebook.sources.scratch import materialize
from duebook.sources.tables import read_ledger, read_tables


def extract_customer_records(
    installments: DataFrame, statements: DataFrame
) -> DataFrame:
    """Extract customer fields from each record of both feeds. Higher `precedence` takes priority."""

    def select_customer_fields(
        feed: DataFrame, source_priority: int, *customer_columns: str
    ) -> DataFrame:
        precedence = F.struct(F.lit(source_priority).alias("trust"), *ARRIVAL_ORDER)
        return feed.select(*customer_columns, "company_id", precedence).toDF(
            "customer_id",
            "customer_name",
            "customer_tax_id",
            "company_id",
            "precedence",
        )

    installment_customers = select_customer_fields(
        installments, 1, "client_id", "client_name", "client_document_number"
    )
    statement_customers = select_customer_fields(
        statements, 0, "customer_id", "customer_name", "customer_document"
    )
    return installment_customers.unionByName(statement_customers).where(
        F.isnotnull("customer_id")
    )


def build_customer_master(customer_records: DataFrame) -> DataFrame:
    """Return one row per customer, with the highest-precedence non-blank name and tax id."""

    def pick_by_precedence(name: str) -> Column:
        return F.max(F.when(~is_blank(name), F.struct("precedence", name)))

    variant_key = ["customer_id", "customer_name", "customer_tax_id", "company_id"]
    variants = customer_records.groupBy(*variant_key).agg(
        F.max("precedence").alias("precedence"), F.count("*").alias("records")
    )
    non_blank_name = F.when(~is_blank("customer_name"), F.col("customer_name"))
    return variants.groupBy("customer_id").agg(
        *(
            pick_by_precedence(name)[name].alias(name)
            for name in ("customer_name", "customer_tax_id")
        ),
        F.count_distinct(non_blank_name).alias("name_count"),
        F.sum("records").alias("record_count"),
        F.count_distinct("company_id").alias("company_count"),
    )


def group_by_tax_id(customer_records: DataFrame) -> DataFrame:
    """Group customers connected by shared tax ids, given (`customer_id`, `customer_tax_id`) rows.

    Customers that share a tax id link only to the lowest customer id among them, which keeps the edge
    count linear rather than quadratic. Each tax id is counted once per group, under that customer.
    """
    customer_tax_ids = materialize(
        customer_records.where(F.isnotnull("customer_id"))
        .select("customer_id", "customer_tax_id")
        .distinct()
        .select("customer_id", bare_tax_id("customer_tax_id").alias("tax_id"))
    )
    representatives = (
        customer_tax_ids.where(F.isnotnull("tax_id"))
        .groupBy("tax_id")
        .agg(F.min("customer_id").alias("first_holder"))
    )
    edges = skew_join(customer_tax_ids, representatives, ["tax_id"], "inner").drop(
        "tax_id"
    )
    components = find_connected_components(edges).toDF("customer_id", "root")
    members = (
        union_all(
            [
                customer_tax_ids.select("customer_id"),
                representatives.toDF("tax_id", "customer_id"),
            ]
        )
        .groupBy("customer_id")
        .agg(F.count("tax_id").alias("tax_ids"))
        .join(components, "customer_id", "left")
        .withColumn("group_id", F.coalesce("root", "customer_id"))
    )
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("tax_ids").alias("tax_id_count")
    )
    return skew_join(
        members.select("customer_id", "group_id"), group_stats, ["group_id"]
    )


def find_similar_names(
    customers: DataFrame, max_distance: int = 2, min_length: int = 10
) -> DataFrame:
    """Return customer pairs whose names (letters and digits only) are within `max_distance` edits."""
    names = customers.select("customer_id", name_letters("customer_name")).toDF(
        "id", "text"
    )
    pairs = find_similar_pairs(
        names.where(F.length("text") >= min_length), max_distance
    )
    return pairs.toDF("customer_a", "customer_b", "distance")


def _read_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_customer_records(
        *read_tables(spark, data_dir, "installment_feed", "statement_feed")
    )


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per customer id, preferring the installment feed to statements."""
    return build_customer_master(_read_customer_records(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids linked directly or transitively by shared tax ids in the feeds or ledger."""
    return group_by_tax_id(
        union_all(
            [_read_customer_records(spark, data_dir), read_ledger(spark, data_dir)]
        )
    )


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers by fuzzy name matching."""
    return find_similar_names(customer_master(spark, data_dir))
