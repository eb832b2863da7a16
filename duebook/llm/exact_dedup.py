"""Exact deduplication against a persistent index of text digests.

Texts are duplicates if they are identical after collapsing ASCII whitespace runs to single spaces.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.corpus import doc_id, read_documents, row_struct, text_or_empty
from duebook.operators.joins import skew_join, broadcast_if_small
from duebook.sinks.buckets import bucketed_table
from duebook.sources.filesystem import Location
from duebook.sources.scratch import materialize, create_work_folder

# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_BUCKET_COUNT_FILE = "_buckets"


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the normalised `text` column."""
    return F.unhex(
        F.sha2(F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE, " "), 256)
    ).alias("digest")


class DigestIndex:
    """A persistent index from each text's `digest` to the `keep_id` of its retained document.

    The index is a Parquet table at `path`, bucketed and sorted by digest, so batches can be
    sort-merge joined without shuffling the index. A new index has `buckets` buckets, defaulting to
    the session's shuffle partition count; an existing index keeps its bucket count. Concurrent
    writers are not supported.

    For each text, the document with the smallest id in the first batch containing it is retained.
    Adding a batch is idempotent, including after a crash, and returns the same result.

    Null text is treated as empty, and texts are hashed without truncation. Non-null ids take
    precedence over null ids. An empty batch produces an empty result.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        index_dir = Location(spark, path)
        if not (index_dir / _BUCKET_COUNT_FILE).exists():
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            index_dir.create_text(_BUCKET_COUNT_FILE, str(buckets))
        self.buckets = int((index_dir / _BUCKET_COUNT_FILE).read_text())
        self._spark = spark
        table_spec = (
            index_dir.uri,
            "digest",
            self.buckets,
            "digest binary, keep_id bigint",
        )
        self._table = partial(bucketed_table, spark, *table_spec, sorted_by_key=True)

    def entries(self) -> DataFrame:
        """Return the current index entries."""
        with self._table() as table_name:
            return self._spark.table(table_name)

    def unseen(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows not yet in the index. `batch_df` must be unique on `digest`."""
        return self._merge(batch_df, "left_anti")

    def add(self, docs_df: DataFrame) -> DataFrame:
        """Index a batch and return a deduplication report with one row per input row.

        The columns are doc_id, keep_id, group_size (rows in the batch with the same text), kept and
        text_sha256. Duplicate rows are all counted and get the same result.
        """
        digests_df = materialize(docs_df.select(doc_id(), text_digest()))
        return skew_join(
            digests_df, self._claim(digests_df), ["digest"], "inner"
        ).select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def drop_copies(self, docs_df: DataFrame) -> DataFrame:
        """Index a batch and deduplicate it, both internally and against earlier batches.

        Ties on both id and text go to the row whose other columns sort first when cast to string.

        Rows with a unique, non-null id are filtered by id alone, so their text is hashed only once
        and is not shuffled as long as the excluded ids are few enough to broadcast.
        """
        report_df = self.add(docs_df)
        is_ambiguous = ((F.count("*") > 1) | F.col("doc_id").isNull()).alias("shared")
        id_status_df = report_df.groupBy("doc_id").agg(
            F.bool_or("kept").alias("kept"), is_ambiguous
        )
        flagged_ids_df = materialize(
            id_status_df.where(F.col("shared") | ~F.col("kept"))
        )
        num_flagged, num_unresolved = flagged_ids_df.agg(
            F.count("*"), F.count_if("kept")
        ).first()

        keyed_df = docs_df.select(row_struct(), doc_id())
        excluded_ids_df = broadcast_if_small(
            flagged_ids_df.select("doc_id"), num_flagged
        )
        retained_df = keyed_df.where(F.col("doc_id").isNotNull()).join(
            excluded_ids_df, "doc_id", "left_anti"
        )
        if not num_unresolved:
            return retained_df.select("row.*")
        unresolved_df = skew_join(
            keyed_df,
            flagged_ids_df.where("kept"),
            ["doc_id"],
            "left_semi",
            nulls_match=True,
        )
        return retained_df.select("row.*").union(
            _select_retained_docs(unresolved_df.select("row.*"), report_df)
        )

    def compact_to(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to `path`, with one sorted file per bucket."""
        compacted_index = DigestIndex(self._spark, path, buckets or self.buckets)
        compacted_index._append(self.entries())
        return compacted_index

    def _claim(self, digests_df: DataFrame) -> DataFrame:
        """Append new digests and return group_size and keep_id for each digest in the batch."""
        aggregates = F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        # Materialise so that the optimiser cannot push the anti-join below the aggregation.
        groups_df = materialize(digests_df.groupBy("digest").agg(*aggregates))
        self._append(groups_df)
        return self._merge(groups_df.drop("keep_id"), "inner")

    def _append(self, entries_df: DataFrame) -> None:
        with self._table() as table_name:
            self.unseen(entries_df).select("digest", "keep_id").write.insertInto(
                table_name
            )

    def _merge(self, batch_df: DataFrame, how: str) -> DataFrame:
        repartitioned_df = batch_df.repartition(self.buckets, "digest")
        return repartitioned_df.join(self.entries().hint("merge"), "digest", how)


def _select_retained_docs(docs_df: DataFrame, report_df: DataFrame) -> DataFrame:
    """Return one row of `docs_df` for each (id, text) pair marked as kept in `report_df`."""
    retained_keys_df = report_df.where("kept").select(
        F.struct("doc_id", F.unhex("text_sha256").alias("digest")).alias("key")
    )
    keyed_df = docs_df.select(
        row_struct(), F.struct(doc_id(), text_digest()).alias("key")
    )
    tiebreaker = F.col("row").dropFields("text").cast("string")
    deduped_df = keyed_df.groupBy("key").agg(F.min_by("row", tiebreaker).alias("row"))
    return deduped_df.join(retained_keys_df.distinct(), "key", "left_semi").select(
        "row.*"
    )


def create_temp_index(spark: SparkSession) -> DigestIndex:
    """Create an empty index that lasts for the lifetime of the Spark application."""
    return DigestIndex(spark, create_work_folder(spark, "digests"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text digest and the id of the document retained for that text."""
    return create_temp_index(spark).add(read_documents(spark, data_dir))
