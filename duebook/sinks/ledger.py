"""Parquet-backed ledger table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.columns import all_not_null
from duebook.functions.digests import DIGEST_COLUMNS, row_key, with_digests
from duebook.operators.conform import to_spark_schema
from duebook.operators.joins import prefilter_by_keys, build_range_predicate
from duebook.operators.upsert import assign_ids, changed_rows, net_changes
from duebook.schema import BUSINESS_COLUMNS, INSTALLMENT_KEY, LEDGER_COLUMNS
from duebook.sinks.published import KeyedTable


class RowKeyTable(KeyedTable):
    """A table keyed and bucketed by `row_key`, sorted by installment key within each bucket.

    `read_for` expects keys in the format returned by `Rows.row_keys`.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Mapping[str, str]):
        schema = to_spark_schema(columns)
        super().__init__(
            spark, path, ["row_key"], schema, INSTALLMENT_KEY, bucket_by="row_key"
        )

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to match the table's bucketing.

        For full ledger rows, the digest columns would dominate the shuffle size, so they are
        dropped before the shuffle and recomputed after it.
        """
        if not BUSINESS_COLUMNS.keys() <= set(df.columns):
            return super().aligned(df)
        repartitioned_df = df.drop(*DIGEST_COLUMNS).repartition(
            self.bucket_count, row_key()
        )
        return with_digests(repartitioned_df).select(*df.columns)

    def _narrowed(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Prefilter by row key, adding an installment key range predicate when it is safe.

        Installment keys allow data skipping, whereas digests do not. Two different keys can share a
        digest only if one contains a null. The other can then be fully non-null only if the
        category also contains the digest separator, so the range predicate is omitted in that case.
        """
        has_null_key = ~all_not_null(INSTALLMENT_KEY)
        if keys_df.where(has_null_key & F.col("category_id").contains("|")).isEmpty():
            non_null_keys_df = keys_df.where(~has_null_key).select(*INSTALLMENT_KEY)
            df = df.where(has_null_key | build_range_predicate(non_null_keys_df))
        return prefilter_by_keys(df, keys_df.select("row_key"))


class LedgerTable(RowKeyTable):
    """The ledger table. Rows are inserted or updated, never deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, LEDGER_COLUMNS)

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from existing ledger rows. No-op if the table already exists."""
        if not self.exists():
            self.make_room(df.count())
            self.write(self.aligned(df.select(*LEDGER_COLUMNS)))

    def upsert(self, batch_df: DataFrame, keys_df: DataFrame) -> None:
        """Upsert one batch in a single commit.

        The batch must be unique per row key and timestamped by `updated_at`. `keys_df` must include
        all of the batch's keys and should be cheaper to compute than the batch itself.
        """
        self.make_room(keys_df.count())
        self._write_changes(
            changed_rows(self.read_for(keys_df), self.aligned(batch_df))
        )

    def upsert_many(
        self, batches_df: DataFrame, keys_df: DataFrame, order_by: Sequence[str]
    ) -> None:
        """Upsert multiple batches in `order_by` order, in a single commit."""
        self.make_room(keys_df.count())
        self._write_changes(
            net_changes(self.read_for(keys_df), self.aligned(batches_df), order_by)
        )

    def highest_id(self) -> int:
        """Return the maximum ledger ID, floored at 0.

        The value comes from version metadata. Older tables without it are scanned until their next
        write records it.
        """
        if "highest_id" in self._state or not self.exists():
            return self._state.get("highest_id", 0)
        return _get_max_ledger_id(self._read_parts(self._live_parts))

    def _write_changes(self, changes_df: DataFrame) -> None:
        with_ids_df = assign_ids(changes_df, self.highest_id(), self.bucket_count)
        self.write(with_ids_df.select(*LEDGER_COLUMNS))

    def _notes_on(self, part_uri: str) -> dict:
        ids_df = self.spark.read.schema("ledger_id bigint").parquet(part_uri)
        return {"highest_id": max(self.highest_id(), _get_max_ledger_id(ids_df))}


def _get_max_ledger_id(df: DataFrame) -> int:
    return max(df.agg(F.max("ledger_id")).first()[0] or 0, 0)
