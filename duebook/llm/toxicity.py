"""Toxicity scoring using k-nearest neighbours with exact TF-IDF cosine similarity.

Toxic words are a small fraction of a toxic text, so with the full vocabulary its nearest neighbours
would only share its topic. Vectors are therefore limited to terms associated with the label (Yang
and Pedersen, "A Comparative Study on Feature Selection in Text Categorization", 1997).
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from duebook.llm.corpus import (
    doc_id,
    in_fold,
    read_corpus,
    read_documents,
    sample_labels,
)
from duebook.llm.near_dedup import find_near_duplicates
from duebook.llm.toxicity_model import (
    BagOfWords,
    Example,
    Lexicon,
    KnnClassifier,
    split_words,
)
from duebook.llm.workers import apply_text_udf, share, ship_package, valid_utf8_text
from duebook.sources.scratch import materialize

_BAG_SCHEMA = "bag struct<terms: array<int>, counts: array<int>>, coverage double"
_VOTE_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, label: int, cosine: double>>"
)
_TERM_COUNTS_SCHEMA = "term string, toxic double, total double"
# About 15 MB per worker.
_TERM_BATCH_SIZE = 150_000
# Tolerance for floating-point error from summing the same weights in a different order.
_EPSILON = 1e-6


@dataclass(frozen=True)
class ToxicityScorer:
    """Scores documents by their nearest `neighbours` among up to `max_examples` labelled examples.

    The lexicon contains every word whose examples are toxic far more often than the rest, with a
    log-likelihood ratio (G-statistic) of at least `min_evidence`. Document frequencies are computed
    over all documents. Each group of exact or near-duplicate examples counts once in feature
    selection, voting and calibration, because duplicates add no evidence.

    Scores depend only on the full text. Texts with no lexicon terms, including null and empty ones,
    get the base rate of such examples and no evidence. Rows are scored independently of their ids;
    if several rows share a labelled id, one is used as the example. Ties in cosine similarity are
    broken deterministically. Without labels, every score is 0.25. Empty input returns no rows.
    """

    neighbours: int = 15
    max_examples: int = 100_000
    min_evidence: float = 15.0

    def report(
        self, docs: DataFrame, labels: DataFrame, label_col: str = "toxic"
    ) -> DataFrame:
        """Return doc_id, score, predicted and evidence (the nearest examples) for each row."""
        spark = docs.sparkSession
        texts = docs.select(doc_id(), "text")
        sample = _with_duplicate_weights(
            texts, sample_labels(labels, label_col, self.max_examples)
        )
        terms = self._telling_terms(texts.join(sample, "doc_id"))
        features = apply_text_udf(spark, Lexicon(terms), _BAG_SCHEMA).alias("found")
        bags = materialize(texts.select("doc_id", features))

        labelled = bags.join(sample, "doc_id").groupBy("doc_id", "label", "group")
        examples = labelled.agg(
            F.sum("weight").alias("weight"), F.min("found").alias("found")
        )
        model = KnnClassifier(
            _collect_examples(examples), _idf(bags, len(terms)), self.neighbours
        )
        broadcast_model = share(spark, model)
        arrow_type = to_arrow_type(DataType.fromDDL(_VOTE_SCHEMA))

        @F.arrow_udf(_VOTE_SCHEMA)
        def predict(bag: pa.Array, coverage: pa.Array) -> pa.Array:
            return pa.array(
                map(broadcast_model.value, _as_bags(bag), coverage.to_pylist()),
                arrow_type,
            )

        return bags.select(
            "doc_id", predict("found.bag", "found.coverage").alias("vote")
        ).select(
            "doc_id",
            "vote.score",
            (F.col("vote.score") >= 0.5).cast("int").alias("predicted"),
            "vote.evidence",
        )

    def _telling_terms(self, examples: DataFrame) -> list[bytes]:
        weight = F.col("weight")
        toxic_weight, total_weight = examples.agg(
            F.sum(weight * F.col("label")), F.sum(weight)
        ).first()
        if not 0 < (toxic_weight or 0) < total_weight:
            return []
        ship_package(examples.sparkSession)
        texts = examples.select("label", weight, valid_utf8_text().alias("text"))
        partial_counts = texts.mapInArrow(count_uses, _TERM_COUNTS_SCHEMA)
        term_counts = partial_counts.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in ("toxic", "total"))
        )
        toxic, total = F.col("toxic"), F.col("total")
        split_log_likelihood = _log_likelihood(toxic, total) + _log_likelihood(
            toxic_weight - toxic, total_weight - total
        )
        g_statistic = 2 * (
            split_log_likelihood
            - _log_likelihood(F.lit(toxic_weight), F.lit(total_weight))
        )
        min_toxic_rate = (1 + toxic_weight / total_weight) / 2
        is_predictive = (toxic >= min_toxic_rate * total) & (
            g_statistic >= self.min_evidence
        )
        selected_terms = (
            term_counts.where(is_predictive)
            .select(F.round(-g_statistic, 6), "term")
            .collect()
        )
        return [term.encode() for _, term in sorted(selected_terms)]


def _with_duplicate_weights(texts: DataFrame, sample: DataFrame) -> DataFrame:
    """Add each sampled id's near-duplicate `group` and a `weight` of 1 / the group's row count."""
    components = find_near_duplicates(texts.join(sample, "doc_id", "left_semi"))
    doc_groups = materialize(
        components.select("doc_id", F.col("component_id").alias("group"))
    )
    weights = doc_groups.groupBy("group").agg((1 / F.count("*")).alias("weight"))
    weighted = (
        doc_groups.distinct().join(F.broadcast(weights), "group").join(sample, "doc_id")
    )
    return F.broadcast(materialize(weighted))


def count_uses(
    batches: Iterator[pa.RecordBatch], terms_at_once: int = _TERM_BATCH_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield partial toxic and total document counts per term from batches of labels and texts.

    Rows are weighted by the `weight` column if it is present.
    """
    toxic_counts, total_counts = Counter(), Counter()

    def flush_counts() -> pa.RecordBatch:
        terms = pa.array(list(total_counts), pa.string())
        counts = list(map(toxic_counts.get, total_counts, repeat(0))), list(
            total_counts.values()
        )
        counts = [pa.array(column, pa.float64()) for column in counts]
        toxic_counts.clear()
        total_counts.clear()
        return pa.record_batch([terms, *counts], ["term", "toxic", "total"])

    for batch in batches:
        weights = (
            batch["weight"].to_pylist() if "weight" in batch.schema.names else repeat(1)
        )
        for label, weight, text in zip(
            batch["label"].to_pylist(), weights, batch["text"]
        ):
            doc_terms = set(split_words(text.as_py()))
            if weight != 1:
                doc_terms = dict.fromkeys(doc_terms, weight)
            total_counts.update(doc_terms)
            if label:
                toxic_counts.update(doc_terms)
            if len(total_counts) >= terms_at_once:
                yield flush_counts()
    if total_counts:
        yield flush_counts()


def _collect_examples(examples: DataFrame) -> Iterator[Example]:
    """Collect examples to the driver. Bag size is bounded by the lexicon, not by text length."""
    columns = "doc_id", "label", "group", "weight", "found.coverage", "found.bag"
    *scalar_columns, bags = examples.select(*columns).toArrow().columns
    return map(
        Example, *(column.to_pylist() for column in scalar_columns), _as_bags(bags)
    )


def _as_bags(column: pa.Array | pa.ChunkedArray) -> Iterator[BagOfWords]:
    return (
        BagOfWords(tuple(bag["terms"]), tuple(bag["counts"]))
        for bag in column.to_pylist()
    )


def _log_likelihood(positives: Column, total: Column) -> Column:
    """Return the Bernoulli log-likelihood of the labels at their observed positive rate."""
    return sum(
        F.when(n > _EPSILON, n * F.log(n / total)).otherwise(0.0)
        for n in (positives, total - positives)
    )


def _idf(bags: DataFrame, term_count: int) -> np.ndarray:
    doc_freqs = np.zeros(term_count)
    doc_terms = bags.select(F.explode("found.bag.terms").alias("term"))
    for term, count in doc_terms.groupBy("term").count().collect():
        doc_freqs[term] = count
    return 1 + np.log((1 + bags.count()) / (1 + doc_freqs))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on four fifths of the labels."""
    is_held_out = in_fold(5, 0)
    labels = read_corpus(spark, data_dir, "labels").where(~is_held_out)
    return (
        ToxicityScorer()
        .report(read_documents(spark, data_dir), labels)
        .select(
            "doc_id",
            is_held_out.alias("held_out"),
            "score",
            "predicted",
            F.to_json("evidence").alias("evidence"),
        )
    )
