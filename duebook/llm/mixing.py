"""Mix data sources to target weights by upsampling or downsampling their documents."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.corpus import doc_id, read_documents, row_struct, text_or_empty
from duebook.operators.joins import skew_join, broadcast_if_small
from duebook.operators.running import (
    running_count,
    running_sum,
    with_running_aggregates,
)
from duebook.sources.scratch import materialize

DEFAULT_WEIGHTS = (5, 2, 1)

_WORD = r"[^\x20\x09-\x0D]+"


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(_WORD))


@dataclass(frozen=True, eq=False)
class MixtureSpec:
    """Specifies how much each `source` contributes to a corpus.

    `weights` is a DataFrame of `source` and `weight`, or a sequence cycled over the sources in code
    point order, nulls last. A budget of `scale` times the total document size is allocated by
    weight. Each source is capped at `max_repeats` times its own size, and the excess is
    redistributed to the others where possible. `size` measures a document, by default in words.

    A source's sampling rate is its target divided by its size. Each document is emitted floor(rate)
    times, plus once more if a hash of `seed` and its id falls below the fractional part of the
    rate, so sampling is deterministic.

    A null source is treated as its own source. Null texts and sizes count as 0, and long texts are
    not truncated. A source with zero size or no positive weight contributes nothing. Duplicate rows
    are all counted; rows with equal or null ids share the same random draw. Empty input produces an
    empty result.
    """

    weights: DataFrame | Sequence[float] = DEFAULT_WEIGHTS
    max_repeats: float = 3
    scale: float = 1.0
    size: Column | None = None
    seed: int = 0

    def report(self, docs_df: DataFrame) -> DataFrame:
        """Return a sampling report with one row per input row.

        The columns are doc_id, size, source_size, target, taken (size * copies), source and copies.
        """
        sizes_df = materialize(self._measured(docs_df))
        sampled_size = (F.col("size") * F.col("copies")).alias("taken")
        return self._with_copies(sizes_df).select(
            "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
        )

    def apply(self, docs_df: DataFrame) -> DataFrame:
        """Return the mixed corpus, emitting each row with all its columns once per sampled copy."""
        copy_counts_df = self._with_copies(self._measured(docs_df, row_struct()))
        return copy_counts_df.select(
            "row", F.explode(F.array_repeat(F.lit(0), "copies"))
        ).select("row.*")

    def _measured(self, docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
        size = F.zeroifnull(
            (word_count() if self.size is None else self.size).cast("long")
        )
        return docs_df.select(
            doc_id(), F.col("source").cast("string"), size.alias("size"), *extra_cols
        )

    def _with_copies(self, sizes_df: DataFrame) -> DataFrame:
        sources_df = materialize(
            sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        num_sources, total_size = sources_df.agg(
            F.count("*"), F.sum("source_size")
        ).first()
        targets_df = self._targets(
            self._weighted(sources_df), (total_size or 0) * self.scale
        )
        joined_df = skew_join(
            sizes_df,
            broadcast_if_small(targets_df, num_sources),
            ["source"],
            nulls_match=True,
        )

        rate = F.zeroifnull(F.try_divide("target", "source_size"))
        uniform_draw = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), "doc_id"), 11
        ) / float(1 << 53)
        num_copies = F.floor(rate) + (uniform_draw < rate - F.floor(rate)).cast("int")
        return joined_df.withColumn("copies", num_copies.cast("int"))

    def _weighted(self, sources_df: DataFrame) -> DataFrame:
        if isinstance(self.weights, DataFrame):
            source_weights_df = self.weights.groupBy("source").agg(
                F.sum("weight").alias("weight")
            )
            weighted_df, weight = skew_join(
                sources_df, source_weights_df, ["source"], nulls_match=True
            ), F.col("weight")
        else:
            weighted_df = with_running_aggregates(
                sources_df, [], [F.asc_nulls_last("source")], place=running_count()
            )
            weight_cycle = F.lit([float(weight) for weight in self.weights])
            weight = F.get(
                weight_cycle, ((F.col("place") - 1) % len(self.weights)).cast("int")
            )
        weight = F.greatest(weight.cast("double"), F.lit(0.0))
        return weighted_df.select("source", "source_size", weight.alias("weight"))

    def _targets(self, sources_df: DataFrame, budget: float) -> DataFrame:
        """Allocate the budget by water-filling: each source's target is min(cap, level * weight).

        Sources reach their caps in ascending order of cap / weight. Each source gives a candidate
        level by assuming that only the sources before it are capped. No candidate exceeds the true
        level and one equals it, so the maximum is used.
        """
        cap = F.col("source_size") * float(self.max_repeats)
        active_df = materialize(sources_df.withColumn("cap", cap)).where(
            F.col("weight") > 0
        )
        reverse_cap_order = [F.try_divide("cap", "weight").desc(), "source"]
        cumulative_df = with_running_aggregates(
            active_df,
            [],
            reverse_cap_order,
            caps=running_sum("cap"),
            weights=running_sum("weight"),
        )
        total_cap = active_df.agg(F.sum("cap")).first()[0] or 0.0
        level = cumulative_df.agg(
            F.max((budget - total_cap + F.col("caps")) / F.col("weights"))
        ).first()[0]
        target = F.least(cap, F.col("weight") * (level or 0.0))
        return sources_df.select("source", "source_size", target.alias("target"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights 5, 2, 1 and at most 3 repeats."""
    return MixtureSpec().report(read_documents(spark, data_dir))
