"""String similarity self-join by edit distance, without an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.joins import skew_join
from duebook.operators.union import union_all
from duebook.sources.scratch import materialize

# Ids that share a text are paired in tiles of roughly TILE_SIZE x TILE_SIZE.
TILE_SIZE = 256


def find_similar_pairs(
    df: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return all pairs `id_a` < `id_b` whose texts have an edit `distance` up to `max_distance`.

    Input (`id`, `text`) rows must be unique. The search runs on distinct texts, so duplicates add
    no cost until matches are expanded back to ids. That step emits only true matches, and
    distributes the pairs of a frequent text across many tasks.
    """
    df = materialize(df.select("id", "text"))
    texts = df.groupBy("text").agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
    self_pairs = texts.selectExpr(
        "text text_a", "text text_b", "tiles tiles_a", "tiles tiles_b"
    )
    pairs = union_all(
        [
            _find_similar_texts(texts, max_distance),
            self_pairs.withColumn("distance", F.lit(0)),
        ]
    )
    tiled_ids = skew_join(df, texts, ["text"]).select(
        "id", "text", F.pmod(F.xxhash64("id"), "tiles")
    )
    for side in "ab":
        pairs = pairs.withColumn(
            f"tile_{side}", F.expr(f"explode(sequence(0, tiles_{side} - 1))")
        )
    for side in "ab":
        columns = [f"{name}_{side}" for name in ("id", "text", "tile")]
        pairs = _repartition_for_fanout(pairs, columns[1:]).join(
            tiled_ids.toDF(*columns), columns[1:]
        )
    is_unique_pair = (F.col("distance") > 0) | (F.col("id_a") < F.col("id_b"))
    return pairs.where(is_unique_pair).select(
        F.least("id_a", "id_b").alias("id_a"),
        F.greatest("id_a", "id_b").alias("id_b"),
        "distance",
    )


def _find_similar_texts(texts: DataFrame, max_distance: int) -> DataFrame:
    """Find pairs of distinct texts within `max_distance` using deletion neighbourhoods.

    Texts at most k edits apart become equal once up to k characters are deleted from each (Bocek,
    Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007), so the search is exact.
    Texts that share a deletion variant are at most 2k edits apart: unlike blocking on words or
    n-grams, a common prefix creates no large bucket, and candidates stay proportional to matches.
    """
    keyed = texts.withColumn("key", F.unhex(F.md5("text")))
    variants = _repartition_for_fanout(keyed, ["key"]).selectExpr(
        "key", "text", "length(text) + 1 AS cut"
    )
    for _ in range(max_distance):
        # Delete from right to left and skip characters equal to the next one, so each variant is
        # generated exactly once. Position 0 deletes nothing.
        variants = (
            variants.selectExpr(
                "key", "text", "explode(sequence(0, greatest(cut - 1, 0))) AS cut"
            )
            .where("cut = 0 OR substring(text, cut, 1) != substring(text, cut + 1, 1)")
            .withColumn(
                "text", F.expr("left(text, cut - 1) || substring(text, cut + 1)")
            )
        )
    variants = variants.select("key", F.xxhash64("text").alias("remnant"))
    # Spark's size estimate ignores the explode fan-out, so hint a merge join to prevent a broadcast.
    candidates = (
        variants.toDF("key_a", "remnant")
        .join(variants.toDF("key_b", "remnant").hint("merge"), "remnant")
        .where(F.col("key_a") < F.col("key_b"))
        .select("key_a", "key_b")
        .distinct()
    )
    for side in "ab":
        suffixed = keyed.toDF(*(f"{name}_{side}" for name in keyed.columns))
        candidates = skew_join(candidates, suffixed, [f"key_{side}"])
    distance = F.levenshtein("text_a", "text_b", max_distance)
    return candidates.withColumn("distance", distance).where(F.col("distance") > 0)


def _repartition_for_fanout(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Repartition to a fixed partition count, since the input is small but about to fan out."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key_columns
    )
