"""Document quality filtering: rank texts with a preference model and apply a quantile threshold.

Scores depend only on the full text, and null is scored as an empty string. Rows are scored
independently of their ids, so identical texts get the same result. Empty input returns no rows.
Without training data, every text scores 0.5 and is kept.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.corpus import (
    doc_id,
    in_fold,
    read_corpus,
    read_documents,
    sample_labels,
)
from duebook.llm.quality_model import (
    FEATURE_COUNT,
    BradleyTerry,
    pairs_from_labels,
    text_features,
)
from duebook.llm.workers import apply_text_udf
from duebook.sources.scratch import materialize

MAX_EXAMPLES = 30_000

# Strengths are bounded and quantized to this resolution, so their exact histogram is small.
_STEPS_PER_UNIT = 1000


@dataclass(frozen=True)
class QualityClassifier:
    """Ranks documents with `model` and rejects the lowest `reject_share` fraction of a corpus.

    If `reject_share` is None, it rejects documents below `boundary`, the strength that best
    separated the labelled examples. The fraction of negative labels would be a poor default: label
    noise inflates it, and good documents would be dropped to reach it.
    """

    model: BradleyTerry
    reject_share: float | None = None
    boundary: float = 0.0

    @classmethod
    def from_labels(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        reject_share: float | None = None,
        max_examples: int = MAX_EXAMPLES,
    ) -> "QualityClassifier":
        """Train on up to `max_examples` sampled documents to rank label 1 above label 0."""
        examples, features = _collect_examples(
            docs, sample_labels(labels, label_col, max_examples)
        )
        targets = examples["label"].to_numpy()
        model = BradleyTerry.fit(features, pairs := pairs_from_labels(targets))
        boundary = (
            _find_best_threshold(model.strengths(features), targets)
            if len(pairs)
            else 0.0
        )
        return cls(model, reject_share, boundary)

    @classmethod
    def from_preferences(
        cls,
        docs: DataFrame,
        preferences: DataFrame,
        reject_share: float,
        max_pairs: int = MAX_EXAMPLES,
    ) -> "QualityClassifier":
        """Train on up to `max_pairs` sampled (`winner_id`, `loser_id`) pairs.

        Sampled pairs with an id missing from `docs` are skipped.
        """
        id_cols = ["winner_id", "loser_id"]
        sample = materialize(
            preferences.select(id_cols).orderBy(F.xxhash64(*id_cols)).limit(max_pairs)
        )
        sampled_ids = sample.select(
            F.explode(F.array(*id_cols)).alias("doc_id")
        ).distinct()
        examples, features = _collect_examples(docs, F.broadcast(sampled_ids))
        id_to_index = {id_: i for i, id_ in enumerate(examples["doc_id"].to_pylist())}
        pairs = [
            [id_to_index[id_] for id_ in pair]
            for pair in sample.collect()
            if id_to_index.keys() >= set(pair)
        ]
        model = BradleyTerry.fit(features, np.array(sorted(pairs), int).reshape(-1, 2))
        return cls(model, reject_share)

    def report(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, score, predicted and strength for each row.

        The score is the probability that the text is preferred to one at the threshold.
        """
        scored = materialize(docs.select(doc_id(), self._strength(docs)))
        margin = F.col("strength") - self._cut(scored)
        return scored.select(
            "doc_id",
            (1 / (1 + F.exp(-margin))).alias("score"),
            (margin >= 0).cast("int").alias("predicted"),
            "strength",
        )

    def drop_poor(self, docs: DataFrame) -> DataFrame:
        """Return the full rows that `report` predicts to be good, without shuffling them."""
        strength = self._strength(docs)
        # Filtering on the boundary gives the same split as its quantile and saves a pass.
        threshold = (
            self.boundary
            if self.reject_share is None
            else self._cut(docs.select(strength))
        )
        return docs.where(strength >= threshold)

    def _strength(self, docs: DataFrame) -> Column:
        raw_strength = apply_text_udf(docs.sparkSession, self.model, "double")
        return (F.rint(raw_strength * _STEPS_PER_UNIT) / _STEPS_PER_UNIT).alias(
            "strength"
        )

    def _cut(self, scored: DataFrame) -> float:
        """Return the quantile cutoff, midway between the last rejected and first kept strength."""
        histogram = scored.groupBy("strength").count().toArrow().sort_by("strength")
        strengths, counts = (column.to_numpy() for column in histogram.columns)
        if self.reject_share is None:
            reject_count = counts[strengths < self.boundary].sum()
        else:
            reject_count = self.reject_share * counts.sum()
        split_idx = np.searchsorted(np.cumsum(counts), reject_count, side="right")
        if split_idx == len(strengths):
            return float(strengths.max(initial=self.boundary)) + 1 / _STEPS_PER_UNIT
        return float(strengths[max(split_idx - 1, 0) : split_idx + 1].mean())


def _collect_examples(
    docs: DataFrame, sample: DataFrame
) -> tuple[pa.Table, np.ndarray]:
    """Collect the rows of the bounded `sample` whose ids are in `docs`, and their features."""
    features = apply_text_udf(docs.sparkSession, text_features, "array<double>").alias(
        "features"
    )
    texts = docs.select(doc_id(), "text").join(sample, "doc_id")
    deduplicated = (
        texts.select(*sample.columns, features)
        .groupBy(sample.columns)
        .agg(F.min("features"))
    )
    examples = deduplicated.toArrow().sort_by("doc_id")
    return examples, pc.list_flatten(examples.columns[-1]).to_numpy().reshape(
        -1, FEATURE_COUNT
    )


def _find_best_threshold(strengths: np.ndarray, labels: np.ndarray) -> float:
    """Return the strength threshold that misclassifies the fewest examples."""
    levels, level_idx = np.unique(strengths, return_inverse=True)
    errors_added = np.cumsum(np.bincount(level_idx, 2 * labels - 1))
    split_idx = np.argmin(np.append(0, errors_added[:-1]))
    return float(
        levels[split_idx - 1 : split_idx + 1].mean() if split_idx else levels[0] - 1
    )


def is_held_out() -> Column:
    return in_fold(3, 1)


def train_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train a classifier, excluding the held-out third of the labels."""
    return QualityClassifier.from_labels(docs, labels.where(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels."""
    docs = read_documents(spark, data_dir)
    scored = train_classifier(docs, read_corpus(spark, data_dir, "labels")).report(docs)
    return scored.select("doc_id", is_held_out().alias("held_out"), *scored.columns[1:])
