import zlib

import numpy as np
import pyarrow.parquet as pq

from duebook.llm.logistic import fit_logistic, sigmoid
from duebook.llm.quality import QualityClassifier, quality_scores
from tests.llm.samples import documents, generate_prose, table
from tests.support import assert_same_rows, rows_of

LABEL_SCHEMA = "doc_id long, quality int"


def generate_corrupted_prose(seed: int, fraction: float) -> str:
    """Generate deliberately corrupted test prose, appending symbols to a fraction of its words."""
    return " ".join(
        w + "###" * (n < fraction * 80)
        for n, w in enumerate(generate_prose(seed, 80).split())
    )


def test_fit_logistic_recovers_known_weights():
    inputs = np.random.default_rng(0).normal(size=(500, 3))
    weights = np.array([2.0, -1.0, 0.0])
    assert np.allclose(
        fit_logistic(inputs, sigmoid(inputs @ weights), 1e-6), weights, atol=1e-3
    )


def test_ranks_by_pairwise_preferences_and_filters_at_quantile(spark):
    docs_df = documents(
        spark, [(n, generate_corrupted_prose(n, n / 100)) for n in range(100)]
    )
    pairs = np.sort(np.random.default_rng(0).integers(0, 100, (600, 2))).tolist()
    preferences_df = table(
        spark, [*pairs, (None, 3), (3, 999)], "winner_id long, loser_id long"
    )
    classifier = QualityClassifier.from_preferences(
        docs_df, preferences_df, reject_share=0.3
    )
    report = classifier.report(docs_df).toArrow().sort_by("doc_id")
    assert np.corrcoef(report["strength"], range(100))[0, 1] < -0.95
    accepted_ids = np.flatnonzero(report["predicted"]).tolist()
    assert len(accepted_ids) == 70
    assert_same_rows(
        classifier.drop_poor(docs_df),
        (r for r in rows_of(docs_df) if r["doc_id"] in accepted_ids),
    )


def test_handles_edge_case_rows_and_labels(spark):
    edge_cases = [
        (50, None),
        (51, ""),
        (None, generate_prose(1, 80)),
        (1, generate_prose(1, 80)),
        (52, generate_prose(2, 100_000)),
    ]
    docs_df = documents(
        spark,
        [
            *((n, generate_corrupted_prose(n, n % 4 == 0)) for n in range(40)),
            *edge_cases,
        ],
    )
    labels = [
        *((n, int(n % 4 > 0)) for n in range(30)),
        (1, 0),
        (2, 1),
        (None, 1),
        (31, None),
    ]
    report = rows_of(
        QualityClassifier.from_labels(
            docs_df, table(spark, labels, LABEL_SCHEMA)
        ).report(docs_df)
    )
    assert len(report) == 45
    assert all(
        0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in report
    )
    scores = {row["doc_id"]: row["score"] for row in report}
    assert [n for n in range(40) if scores[n] < 0.5] == list(range(0, 40, 4))
    assert scores[50] == scores[51] and scores[None] == scores[1]


def test_single_class_gives_equal_scores_and_empty_input_gives_no_rows(spark):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    classifier = QualityClassifier.from_labels(
        docs_df, table(spark, [(1, 1)], LABEL_SCHEMA)
    )
    assert (
        classifier.report(docs_df).select("score", "predicted").collect()
        == [(0.5, 1)] * 2
    )
    assert rows_of(classifier.report(documents(spark, []))) == []


def test_held_out_accuracy(spark, data_root):
    labels = pq.read_table(data_root / "sf0.01" / "labels.parquet").to_pydict()
    true_labels = dict(zip(labels["doc_id"], labels["quality"]))
    scored = rows_of(quality_scores(spark, str(data_root / "sf0.01")))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 3 == 1) for r in scored
    )
    held_out = [row for row in scored if row["held_out"]]
    for label in (0, 1):
        predictions = [
            r["predicted"] for r in held_out if true_labels.get(r["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
