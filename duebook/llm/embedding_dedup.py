"""Near-duplicate detection for embeddings, using an inverted pivot index and cosine verification.

Identical vectors are deduplicated into one weighted vector. Each pivot's posting list is split into
blocks, and a task compares one pair of blocks (a tile) at a time. It emits a link count and one
connected vector per vector, so the pairs in a dense cluster are never enumerated. Vectors close
enough to a pivot to be guaranteed to link with each other (its core) are counted without being
compared, so the cost of a large cluster of near-duplicates is roughly linear in its size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.columns import null_as_false
from duebook.llm.corpus import read_corpus
from duebook.llm.pivots import (
    PivotIndex,
    cosine_similarities,
    iter_row_slices,
    to_matrix,
)
from duebook.llm.tiles import replicate_to_tiles
from duebook.llm.workers import share
from duebook.operators.components import find_connected_components
from duebook.operators.joins import skew_join
from duebook.sources.scratch import materialize

_MATCH_SCHEMA = "key struct<a: long, b: long>, vec_id long, root long, links long"
_VERIFY_BATCH_SIZE = 32


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links (`vec_id`, `embedding`) rows whose cosine similarity is at least `threshold`.

    Similarity is computed in double precision, and pairs below the threshold are never linked.
    `recall` is the target recall for pairs exactly at the threshold; it is higher for more similar
    pairs. For n distinct vectors, the index has `pivots_per_root` * sqrt(n) pivots, capped at
    `max_pivots`. It is fitted on a sample twice that size, and every vector is then indexed.
    `block_rows`, the maximum block size, only affects the execution plan.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked
    and always kept, as are rows with a null id. Vectors of different dimensions are never linked.
    Duplicate rows count as links of each other, and rows with the same id are in the same
    component. Empty input produces an empty result.
    """

    threshold: float = 0.9
    recall: float = 0.98
    pivots_per_root: float = 8
    max_pivots: int = 1 << 16
    block_rows: int = 2048

    def report(self, vectors_df: DataFrame) -> DataFrame:
        """Return vec_id, n_links, component_id (the component's minimum id) and kept per row."""
        keyed_df = _with_embedding_key(vectors_df)
        distinct_df = materialize(
            keyed_df.where(F.col("key").isNotNull())
            .groupBy("key")
            .agg(
                F.min("vec_id").alias("vec_id"),
                F.count("*").alias("weight"),
                F.first("embedding").alias("embedding"),
            )
        )
        matches_df = materialize(self._search(distinct_df))
        roots_df = find_connected_components(matches_df.select("vec_id", "root")).toDF(
            "vec_id", "root"
        )
        exact_links_df = distinct_df.select(
            "key", "vec_id", (F.col("weight") - 1).alias("links")
        )
        grouped_links = exact_links_df.union(matches_df.drop("root")).groupBy(
            "key", "vec_id"
        )
        summary_df = skew_join(
            grouped_links.agg(F.sum("links").alias("links")), roots_df, ["vec_id"]
        ).select("key", "links", F.coalesce("root", "vec_id").alias("root"))
        component_id = F.coalesce("root", "vec_id")
        return skew_join(keyed_df.select("vec_id", "key"), summary_df, ["key"]).select(
            "vec_id",
            F.zeroifnull("links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )

    def measure_recall(
        self, vectors_df: DataFrame, report_df: DataFrame, num_queries: int = 2000
    ) -> float:
        """Estimate the recall of `report_df` by brute-force search for `num_queries` samples."""
        valid_df = (
            _with_embedding_key(vectors_df).where(F.col("key").isNotNull()).drop("key")
        )
        queries_df = materialize(
            valid_df.orderBy(F.xxhash64("vec_id")).limit(num_queries)
        )
        shared_queries = share(vectors_df.sparkSession, queries_df.toArrow()[1])
        threshold = self.threshold

        def count_matches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            queries = to_matrix(shared_queries.value)
            query_dims = _lengths(shared_queries.value)
            for batch in batches:
                matrix = to_matrix(batch[0], queries.shape[1])
                dims = _lengths(batch[0])
                for row_slice in iter_row_slices(len(matrix), len(queries)):
                    is_match = (
                        cosine_similarities(matrix[row_slice], queries) >= threshold
                    )
                    is_match &= dims[row_slice, None] == query_dims
                    yield pa.record_batch({"close": [int(is_match.sum())]})

        counts_df = valid_df.select("embedding").mapInArrow(count_matches, "close long")
        true_links = (
            counts_df.agg(F.sum("close")).first()[0] or 0
        ) - queries_df.count()
        query_report_df = report_df.join(
            F.broadcast(queries_df.select("vec_id")), "vec_id", "left_semi"
        )
        return (
            query_report_df.agg(F.sum("n_links")).first()[0] / true_links
            if true_links
            else 1.0
        )

    def _fit(self, distinct_df: DataFrame, num_vectors: int) -> PivotIndex:
        num_pivots = min(
            self.max_pivots, math.ceil(self.pivots_per_root * math.sqrt(num_vectors))
        )
        # Downsample before the limit so that each partition does not send a full sample.
        downsampled_df = distinct_df.where(
            F.pmod("key.a", F.lit(num_vectors)) < 3 * num_pivots
        )
        sample = (
            downsampled_df.orderBy("key.b")
            .limit(2 * num_pivots)
            .select("embedding")
            .toArrow()
        )
        return PivotIndex.fit(
            to_matrix(sample[0]), num_pivots, self.threshold, self.recall
        )

    def _search(self, distinct_df: DataFrame) -> DataFrame:
        spark = distinct_df.sparkSession
        threshold = self.threshold
        if not (num_vectors := distinct_df.count()):
            return spark.createDataFrame([], _MATCH_SCHEMA)
        index = self._fit(distinct_df, num_vectors)
        shared_index = share(spark, index)

        @F.arrow_udf("nearest array<int>, core int")
        def assign_pivots_udf(vectors: pa.Array) -> pa.Array:
            return _assign_pivots(vectors, shared_index.value, threshold)

        def search_tile(tile: pa.Table) -> pa.Table:
            return _search_tile(tile, shared_index.value, threshold)

        assigned_df = distinct_df.withColumn("place", assign_pivots_udf("embedding"))
        assigned_df = materialize(assigned_df.select(*distinct_df.columns, "place.*"))
        # Cap the block size relative to the average posting list to balance load across tasks.
        block_size = min(
            self.block_rows, 64 + 2 * num_vectors * index.posted // len(index.pivots)
        )
        tiles = _build_tiles(assigned_df, index.posted, block_size).groupBy(
            "pivot", "left", "right"
        )
        return tiles.applyInArrow(search_tile, _MATCH_SCHEMA).unionByName(
            _link_within_cores(assigned_df)
        )


def _assign_pivots(
    vectors: pa.Array, index: PivotIndex, threshold: float
) -> pa.StructArray:
    dim = index.pivots.shape[1]
    matrix = to_matrix(vectors, dim)
    nearest = index.describe(matrix)
    cores = np.where(
        _lengths(vectors) == dim, index.cores(matrix, nearest[:, 0], threshold), -1
    )
    fields = pa.array(list(nearest), pa.list_(pa.int32())), pa.array(cores, pa.int32())
    return pa.StructArray.from_arrays(fields, ["nearest", "core"])


def _build_tiles(
    assigned_df: DataFrame, postings_per_vector: int, block_size: int
) -> DataFrame:
    """Split each pivot's posting list into blocks and replicate them to tiles.

    If a list's largest core exceeds one block, it gets dedicated blocks that are never compared
    with each other.
    """
    postings_df = assigned_df.withColumn(
        "pivot", F.explode(F.slice("nearest", 1, postings_per_vector))
    )
    large_core = F.when(
        (F.col("core") >= 0) & (F.col("count") > block_size), F.struct("count", "core")
    )
    largest_core_size = F.zeroifnull(F.max(large_core)["count"])
    block_counts_df = (
        postings_df.groupBy("pivot", "core")
        .count()
        .groupBy("pivot")
        .agg(
            F.max(large_core)["core"].alias("settled_core"),
            F.ceil(largest_core_size / block_size).alias("settled_blocks"),
            F.ceil((F.sum("count") - largest_core_size) / block_size).alias(
                "open_blocks"
            ),
        )
    )
    in_largest_core = F.col("core") == F.col("settled_core")
    return replicate_to_tiles(
        postings_df.join(F.broadcast(block_counts_df), "pivot"),
        in_largest_core,
        F.col("key.b"),
    )


def _link_within_cores(assigned_df: DataFrame) -> DataFrame:
    members_df = assigned_df.where(F.col("core") >= 0).select(
        "key", "vec_id", "weight", "core"
    )
    cores_df = members_df.groupBy("core").agg(
        F.min("vec_id").alias("root"), F.sum("weight").alias("all")
    )
    link_count = (F.col("all") - F.col("weight")).alias("links")
    return skew_join(members_df, cores_df, ["core"], "inner").select(
        "key", "vec_id", "root", link_count
    )


def _with_embedding_key(vectors_df: DataFrame) -> DataFrame:
    """Return vec_id, embedding and `key`, a 128-bit embedding hash that is null for invalid rows."""
    is_finite = F.forall(
        "embedding", lambda x: null_as_false(F.abs(x.cast("double")) < math.inf)
    )
    is_valid = (
        is_finite
        & F.exists("embedding", lambda x: x != 0)
        & F.col("vec_id").isNotNull()
    )
    key = F.struct(
        F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b")
    )
    return vectors_df.select(
        F.col("vec_id").cast("long"), "embedding", F.when(is_valid, key).alias("key")
    )


def _lengths(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(vectors).to_numpy()


def _search_tile(tile: pa.Table, index: PivotIndex, threshold: float) -> pa.Table:
    """Verify candidate pairs between a tile's two blocks and return the vectors that have links."""
    pivot, left_block, right_block = (
        tile[name][0].as_py() for name in ("pivot", "left", "right")
    )
    block_ids, weights, cores = (
        tile[name].to_numpy() for name in ("own", "weight", "core")
    )
    left = np.flatnonzero(block_ids == left_block)
    right = np.flatnonzero(block_ids == right_block)
    nearest = pc.list_flatten(tile["nearest"]).to_numpy().reshape(len(tile), -1)
    matrix = to_matrix(tile["embedding"])
    dims = _lengths(tile["embedding"])

    pair_mask = index.candidates(pivot, nearest[left], nearest[right])
    pair_mask &= dims[left, None] == dims[right]
    pair_mask &= (cores[left, None] != cores[right]) | (cores[right] < 0)
    if left_block == right_block:
        pair_mask = np.triu(pair_mask, 1)
    for i in range(0, len(left), _VERIFY_BATCH_SIZE):
        row_slice = slice(i, i + _VERIFY_BATCH_SIZE)
        candidates = np.flatnonzero(pair_mask[row_slice].any(axis=0))
        pair_mask[row_slice, candidates] &= (
            cosine_similarities(matrix[left[row_slice]], matrix[right[candidates]])
            >= threshold
        )

    link_counts = np.zeros(len(tile), np.int64)
    roots = tile["vec_id"].to_numpy().copy()
    for i in np.flatnonzero(pair_mask.any(axis=1)):
        row, neighbours = left[i], right[pair_mask[i]]
        link_counts[row] += weights[neighbours].sum()
        link_counts[neighbours] += weights[row]
        roots_to_merge = np.append(roots[neighbours], roots[row])
        if roots_to_merge.min() < roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    matches = pa.table(
        {
            "key": tile["key"],
            "vec_id": tile["vec_id"],
            "root": roots,
            "links": link_counts,
        }
    )
    return matches.filter(link_counts > 0)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at cosine similarity >= 0.9."""
    return EmbeddingDedup().report(read_corpus(spark, data_dir, "embeddings"))
