"""Incremental totals over each installment's latest record, retracting superseded records."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from duebook.functions.columns import all_not_null
from duebook.functions.money import null_as_zero
from duebook.operators.conform import to_spark_schema
from duebook.operators.joins import skew_join
from duebook.operators.latest import keep_last_per_key
from duebook.plans.latest import ARRIVAL_ORDER
from duebook.schema import INSTALLMENT_KEY
from duebook.sinks.published import KeyedTable
from duebook.streaming.inbox import build_batch_writer


@dataclass(frozen=True)
class RestatedTotals:
    """Incrementally maintained sums of `measures` by `group`. Both map column names to types.

    `contribution` transforms records into rows with those columns, preserving any other columns.
    Each micro-batch adds the contributions of its upserted records and subtracts those of the
    records they supersede, so only affected totals are written. The latest records are stored in a
    table rather than in streaming state because one is retained per installment indefinitely.
    """

    group: Mapping[str, str]
    measures: Mapping[str, str]
    contribution: Callable[[DataFrame], DataFrame]

    def table(self, spark: SparkSession, folder: str) -> KeyedTable:
        schema = to_spark_schema({**self.group, **self.measures})
        return KeyedTable(spark, f"{folder}/totals", list(self.group), schema)

    def maintain(self, records_df: DataFrame, folder: str) -> DataStreamWriter:
        valid_df = records_df.where(all_not_null(INSTALLMENT_KEY))
        return build_batch_writer(
            valid_df, folder, lambda df, batch_id: self._apply(df, batch_id, folder)
        )

    def _apply(self, batch_df: DataFrame, batch_id: int, folder: str) -> None:
        """Upsert the latest records, with their previous versions in `displaced`, then update totals.

        The second step depends only on rows written by the first, so a failure between them is safe.
        """
        spark = batch_df.sparkSession
        incoming_df = keep_last_per_key(batch_df, INSTALLMENT_KEY, ARRIVAL_ORDER)
        record = F.struct(*incoming_df.columns)
        schema = incoming_df.withColumn("displaced", record).schema
        latest_table = KeyedTable(spark, f"{folder}/latest", INSTALLMENT_KEY, schema)

        existing_df = latest_table.read_for(batch_df.select(*INSTALLMENT_KEY))
        previous_df = existing_df.select(*INSTALLMENT_KEY, record.alias("displaced"))
        is_newer = F.struct(*ARRIVAL_ORDER) > F.struct(
            *(f"displaced.{n}" for n in ARRIVAL_ORDER)
        )
        joined_df = incoming_df.join(previous_df, list(INSTALLMENT_KEY), "left")
        latest_table.write(joined_df.where(F.isnull("displaced") | is_newer), batch_id)

        addition = record.withField("sign", F.lit(1))
        retraction = F.col("displaced").withField("sign", F.lit(-1))
        changelog_df = latest_table.last_write().select(
            F.inline(F.array_compact(F.array(addition, retraction)))
        )
        totals_table = self.table(spark, folder)
        totals_table.write(self._restated(changelog_df, totals_table), batch_id)

    def _restated(self, changelog_df: DataFrame, totals_table: KeyedTable) -> DataFrame:
        deltas_df = (
            self.contribution(changelog_df)
            .groupBy(*self.group)
            .agg(
                *(
                    F.sum(F.col(name) * F.col("sign")).alias(name)
                    for name in self.measures
                )
            )
        )
        previous_df = totals_table.read_for(deltas_df.select(*self.group))
        previous_df = previous_df.select(
            *self.group, F.struct(*self.measures).alias("before")
        )
        return skew_join(
            deltas_df, previous_df, list(self.group), nulls_match=True
        ).select(
            *self.group,
            *(
                (null_as_zero(name) + null_as_zero(f"before.{name}"))
                .cast(data_type)
                .alias(name)
                for name, data_type in self.measures.items()
            ),
        )
