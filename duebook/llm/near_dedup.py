"""Near-duplicate detection using an inverted index on MinHash signatures.

1. Identical shingle sets are deduplicated to one representative, which is indexed under each
   (position, value) key of its signature. Dropping unshared keys eliminates most documents.
2. Prefix filtering: two documents with enough matching keys also match on one of their rarest
   keys, their *prefix*. Each prefix posting list takes its most typical member as leader, and lists
   with the same leader form a *candidate group*. Any two similar documents thus share a group.
3. Groups are partitioned into tiles of bounded size, each including the leader. A task counts
   collisions in its tile, verifies them against the full sets and returns one edge per member.
4. Members not connected to their leader are then compared with the rest of their group, tile by
   tile, unless too few of their shingles occur elsewhere in it.

The cost is roughly linear in the size of a near-duplicate cluster; no step enumerates its pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.corpus import doc_id, read_documents, row_struct, text_or_empty
from duebook.llm.minhash import MinHash
from duebook.llm.tiles import replicate_to_tiles
from duebook.llm.workers import apply_text_udf
from duebook.operators.components import find_connected_components
from duebook.operators.joins import skew_join, broadcast_if_small, prefilter_by_keys
from duebook.sources.scratch import materialize

BLOCK_SHINGLES = 500_000

# Per-member overhead in a tile on top of its shingles, mostly for the signature.
_MEMBER_OVERHEAD = 400
_SKETCH_SCHEMA = "struct<n_shingles: long, digest: binary, signature: array<long>>"
_TILE_KEY = ["leader", "left", "right"]


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the minimum connected id) and kept for each row.

    Texts are never truncated. Rows with a null text, no words or a null id match nothing and are
    always kept. Rows that share an id are treated as one document, represented by the text with the
    lowest hash, and share its result. Empty input returns no rows.

    `block_shingles` only affects the query plan: a task holds about twice that many at a time.
    """
    sketches = _compute_sketches(docs, minhash)
    duplicates = _find_duplicate_roots(docs, sketches, minhash, block_shingles)
    component_id = F.coalesce("root", "doc_id")
    return skew_join(
        sketches.select("doc_id", "n_shingles"), duplicates, ["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all their columns."""
    duplicates = materialize(
        _find_duplicate_roots(
            docs, _compute_sketches(docs, minhash), minhash, block_shingles
        )
    )
    duplicate_ids = broadcast_if_small(duplicates.select("doc_id"), duplicates.count())
    return (
        docs.select(row_struct(), doc_id())
        .join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
    )


def _text_key() -> Column:
    return F.xxhash64(text_or_empty()).alias("text_key")


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    sketch = apply_text_udf(docs.sparkSession, minhash.sketch, _SKETCH_SCHEMA).alias(
        "sketch"
    )
    sketches = docs.select(doc_id(), _text_key(), sketch)
    return materialize(sketches.select("doc_id", "text_key", "sketch.*"))


def _find_duplicate_roots(
    docs: DataFrame, sketches: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Map each `doc_id` to `root`, the minimum id in its component, omitting the roots' rows."""
    shingle_sets = materialize(_group_identical_sets(sketches))
    representatives = shingle_sets.where(F.col("doc_id") == F.col("equal_to")).drop(
        "equal_to"
    )
    signatures = sketches.join(representatives, ["doc_id", "text_key"], "left_semi")
    candidate_groups = _build_candidate_groups(
        materialize(_compute_prefixes(signatures, minhash))
    )
    members = materialize(candidate_groups.join(representatives, "doc_id"))

    leader_links = materialize(_link_to_leaders(docs, members, minhash, block_shingles))
    edges = leader_links.select("doc_id", "root")
    large_groups = leader_links.where(F.col("shingles").isNotNull())
    if not large_groups.where(F.col("root") != F.col("leader")).isEmpty():
        edges = edges.union(
            _link_unmatched_members(large_groups, minhash, block_shingles).select(
                "doc_id", "root"
            )
        )

    roots = find_connected_components(edges).toDF("equal_to", "root")
    with_roots = skew_join(shingle_sets, roots, ["equal_to"]).withColumn(
        "root", F.coalesce("root", "equal_to")
    )
    return with_roots.where(F.col("root") != F.col("doc_id")).select("doc_id", "root")


def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    """Pick one non-empty shingle set per id and add `equal_to`, the minimum id with that set."""
    shingle_sets = (
        sketches.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
        .groupBy("doc_id")
        .agg(F.min(F.struct("text_key", "n_shingles", "digest")).alias("set"))
        .select("doc_id", "set.*")
    )
    min_ids = shingle_sets.groupBy("digest").agg(F.min("doc_id").alias("equal_to"))
    return skew_join(shingle_sets, min_ids, ["digest"]).drop("digest")


def _compute_prefixes(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the `prefix` and a key frequency score, `typical`, of docs with enough shared keys."""
    postings = signatures.select("doc_id", F.explode("signature").alias("key"))
    shared_keys = postings.groupBy("key").count().where(F.col("count") > 1)
    rarest_first = F.sort_array(F.collect_set(F.struct("count", "key"))).alias("keys")
    doc_keys = (
        skew_join(postings, shared_keys, ["key"], "inner")
        .groupBy("doc_id")
        .agg(rarest_first)
    )
    prefix_length = F.size("keys") - (minhash.min_matches - 1)
    typicality = F.aggregate(
        "keys.count", F.lit(0.0), lambda acc, count: acc + F.log(count)
    )
    return doc_keys.where(prefix_length > 0).select(
        "doc_id",
        F.slice("keys.key", 1, prefix_length).alias("prefix"),
        typicality.alias("typical"),
    )


def _build_candidate_groups(prefixes: DataFrame) -> DataFrame:
    """Pair each `leader` with every `doc_id` in its posting lists, including its own."""
    postings = prefixes.select("doc_id", "typical", F.explode("prefix").alias("key"))
    leader = F.min_by("doc_id", F.struct(-F.col("typical"), "doc_id")).alias("leader")
    posting_lists = postings.groupBy("key").agg(leader, F.count("*").alias("length"))
    leaders = posting_lists.where(F.col("length") > 1).select("key", "leader")
    return (
        skew_join(postings, leaders, ["key"], "inner")
        .select("leader", "doc_id")
        .distinct()
    )


def _link_to_leaders(
    docs: DataFrame, members: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Find matches within each block plus its leader. Only multi-block groups retain shingles."""
    texts = prefilter_by_keys(docs.select(doc_id(), "text"), members.select("doc_id"))
    texts = texts.withColumn("text_key", _text_key()).dropDuplicates(
        ["doc_id", "text_key"]
    )
    shingles = apply_text_udf(docs.sparkSession, minhash.shingles, "array<long>").alias(
        "shingles"
    )

    block_counts = members.groupBy("leader").agg(
        _blocks(F.col("n_shingles"), block_shingles).alias("blocks")
    )
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    hashed_block = F.array(F.pmod(F.xxhash64("doc_id"), "blocks"))
    block_ids = F.when(F.col("doc_id") == F.col("leader"), all_blocks).otherwise(
        hashed_block
    )
    tiles = (
        skew_join(members, block_counts, ["leader"])
        .join(texts.select("doc_id", "text_key", shingles), ["doc_id", "text_key"])
        .select(
            "leader", "doc_id", "shingles", "blocks", F.explode(block_ids).alias("left")
        )
        .withColumns({"right": F.col("left"), "root": F.col("doc_id")})
    )
    needs_shingles = (F.col("blocks") > 1) & (F.col("doc_id") != F.col("leader"))
    return _search(tiles, minhash).select(
        "leader",
        "doc_id",
        "root",
        F.when(needs_shingles, F.col("shingles")).alias("shingles"),
    )


def _link_unmatched_members(
    members: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Compare each block of members not yet connected to their leader with all other blocks."""
    is_unmatched = F.col("root") != F.col("leader")
    size = F.size("shingles")
    unresolved_groups = members.where(is_unmatched).select("leader").distinct()
    members = skew_join(members, unresolved_groups, ["leader"], "left_semi")
    members = materialize(
        members.join(
            _find_prunable_members(members, minhash), ["leader", "doc_id"], "anti"
        )
    )
    block_counts = members.groupBy("leader").agg(
        _blocks(F.when(is_unmatched, size), block_shingles).alias("open_blocks"),
        _blocks(F.when(~is_unmatched, size), block_shingles).alias("settled_blocks"),
    )
    tiles = replicate_to_tiles(
        skew_join(members, block_counts, ["leader"]),
        ~is_unmatched,
        F.xxhash64("doc_id"),
    )
    return _search(tiles, minhash)


def _find_prunable_members(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Return members with too many unshared shingles to match any other member of their group."""
    occurrences = members.select(
        "leader",
        "doc_id",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_counts = occurrences.groupBy("leader", "shingle").agg(
        F.count("*").alias("uses"),
        F.min("doc_id").alias("doc_id"),
        F.min("size").alias("size"),
    )
    unique_counts = (
        shingle_counts.where(F.col("uses") == 1)
        .groupBy("leader", "doc_id", "size")
        .count()
    )
    max_overlap = F.col("size") - F.col("count")
    return unique_counts.where(
        ~minhash.suffices(max_overlap, F.col("size") + max_overlap)
    )


def _blocks(size: Column, block_shingles: int) -> Column:
    return F.ceil(F.zeroifnull(F.sum(size + _MEMBER_OVERHEAD)) / block_shingles)


def _search(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign connected members of each tile a common `root`, using the leader if it is one."""

    def assign_roots(tile: pa.Table) -> pa.Table:
        shingle_sets = [shingles.values.to_numpy() for shingles in tile["shingles"]]
        initial_roots = tile["root"].to_numpy()
        leader = tile["leader"][0].as_py()
        roots = minhash.connect(shingle_sets, initial_roots)
        roots[np.isin(roots, roots[initial_roots == leader][:1])] = leader
        root_idx = tile.schema.get_field_index("root")
        return tile.set_column(root_idx, tile.field(root_idx), pa.array(roots))

    return tiles.groupBy(*_TILE_KEY).applyInArrow(assign_roots, tiles.schema)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at 75% overlap of five-word shingles."""
    return find_near_duplicates(read_documents(spark, data_dir))
