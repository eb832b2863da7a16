"""Single and batch ledger lookups by key, customer, document or date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.columns import all_not_null
from duebook.functions.text import fold
from duebook.operators.joins import skew_join, prefilter_by_keys
from duebook.operators.union import union_all
from duebook.plans.reports.measures import (
    AMOUNT_COLUMNS,
    MEASURE_NAMES,
    aggregate_measures,
    finalize_measures,
)
from duebook.schema import INSTALLMENT_KEY
from duebook.sources.tables import read_ledger, read_table

DateRange = tuple[date | None, date | None]

_DATE_COLUMN_BY_KIND = {"due": "due_date", "settled": "settled_date"}
# Sentinel for open-ended ranges, in days since the Unix epoch. Larger than any valid date.
_UNBOUNDED_DAY = 2**32


def lookup(
    ledger: DataFrame,
    key: Sequence[int] = (),
    document: str | None = None,
    customer: int | None = None,
    due: DateRange | None = None,
    settled: DateRange | None = None,
) -> DataFrame:
    """Return the rows matching all given criteria. `key` is the installment key or a prefix of it.

    All filters are pushed down to the Parquet scan except `document`, which compares normalized text.
    """
    for name, value in zip(INSTALLMENT_KEY, key):
        ledger = ledger.where(F.col(name) == value)
    if document is not None:
        ledger = ledger.where(fold("document_number") == fold(F.lit(document)))
    if customer is not None:
        ledger = ledger.where(F.col("customer_id") == customer)
    for name, date_range in (("due_date", due), ("settled_date", settled)):
        if date_range is not None:
            start, end = (
                F.col(name) if bound is None else F.lit(bound) for bound in date_range
            )
            ledger = ledger.where(F.col(name).between(start, end))
    return ledger


def lookup_totals_by_key_or_customer(
    requests: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the totals of the matching ledger rows for each 'key' or 'customer' request.

    Each ledger row is expanded to four levels: company, bill, installment and customer. Keys that
    were not requested are filtered out before any aggregation or shuffle. Each request then joins
    to a single aggregate row, which avoids fan-out when many requests target the largest company.
    """
    join_keys = [*INSTALLMENT_KEY, "customer_id"]
    levels = [
        INSTALLMENT_KEY[:1],
        INSTALLMENT_KEY[:2],
        INSTALLMENT_KEY,
        ("customer_id",),
    ]
    is_key = F.col("kind") == "key"
    request_keys = requests.where(F.col("kind").isin("key", "customer")).select(
        "request_id",
        "kind",
        *(
            F.when(is_key & all_not_null(p), F.col(p[-1])).alias(p[-1])
            for p in levels[:3]
        ),
        F.when(~is_key, F.col("customer_id")).alias("customer_id"),
    )

    def build_level_key(level: Sequence[str]) -> Column:
        values = (
            F.when(F.lit(name in level), F.col(name)).alias(name) for name in join_keys
        )
        return F.when(all_not_null(level), F.struct(*values))

    level_keys = F.inline(F.array_compact(F.array(*map(build_level_key, levels))))
    totals = (
        prefilter_by_keys(
            ledger.select("ledger_id", *AMOUNT_COLUMNS.values(), level_keys),
            request_keys.select(join_keys),
        )
        .groupBy(join_keys)
        .agg(
            *aggregate_measures(),
            F.min("ledger_id").alias("first_ledger_id"),
            F.max("ledger_id").alias("last_ledger_id"),
        )
    )
    return skew_join(
        request_keys.distinct(), totals, join_keys, nulls_match=True
    ).select(
        "request_id", "kind", *finalize_measures(), "first_ledger_id", "last_ledger_id"
    )


def lookup_rows_by_document(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows for each 'document' request, ignoring case, accents and trailing spaces."""
    document_key = fold("document_number").alias("document")
    request_keys = (
        requests.where(F.col("kind") == "document")
        .select("request_id", document_key)
        .distinct()
    )
    return skew_join(
        ledger.select("*", document_key), request_keys, ["document"], "inner"
    ).select(
        "request_id",
        "ledger_id",
        "document_number",
        *INSTALLMENT_KEY,
        "category_id",
        "due_date",
        "balance_allocated",
        "settled_amount",
    )


def lookup_totals_by_date_range(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the ledger totals within the date range of each 'due' or 'settled' request.

    Prefix sums avoid a range join: each result is the running total at the end of the range minus
    the running total before its start. The window runs over daily totals, so its size is bounded
    by the number of distinct dates.
    """
    exclusive_start = F.coalesce(F.unix_date("date_from") - 1, F.lit(-_UNBOUNDED_DAY))
    inclusive_end = F.greatest(
        F.coalesce(F.unix_date("date_to"), F.lit(_UNBOUNDED_DAY)), exclusive_start
    )
    signed_bounds = F.stack(
        F.lit(2), F.lit(-1), exclusive_start, F.lit(1), inclusive_end
    ).alias("sign", "day")
    request_bounds = (
        requests.where(F.col("kind").isin(*_DATE_COLUMN_BY_KIND))
        .select("request_id", "kind", signed_bounds)
        .distinct()
    )
    epoch_days = {
        kind: F.unix_date(name).cast("bigint")
        for kind, name in _DATE_COLUMN_BY_KIND.items()
    }
    daily_totals = (
        ledger.withColumns(epoch_days)
        .unpivot(list(AMOUNT_COLUMNS.values()), list(epoch_days), "kind", "day")
        .where(F.isnotnull("day"))
        .groupBy("kind", "day")
        .agg(*aggregate_measures())
    )
    running_window = Window.partitionBy("kind").orderBy("day")
    requested_days = request_bounds.select(
        "kind", "day", F.lit(True).alias("asked")
    ).distinct()
    running_totals = (
        union_all([daily_totals, requested_days])
        .withColumns({name: F.sum(name).over(running_window) for name in MEASURE_NAMES})
        .where("asked")
    )
    return (
        skew_join(request_bounds, running_totals, ["kind", "day"])
        .groupBy("request_id", "kind")
        .agg(
            *(F.sum(F.col(name) * F.col("sign")).alias(name) for name in MEASURE_NAMES)
        )
        .select("request_id", "kind", *finalize_measures())
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "lookup_requests"), read_ledger(spark, data_dir)


def lookup_by_key_or_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for each request by company, bill, installment or customer."""
    return lookup_totals_by_key_or_customer(*_read_inputs(spark, data_dir))


def lookup_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger rows for each request by document number."""
    return lookup_rows_by_document(*_read_inputs(spark, data_dir))


def lookup_by_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for each request by due date range or settlement date range."""
    return lookup_totals_by_date_range(*_read_inputs(spark, data_dir))
