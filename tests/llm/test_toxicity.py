import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from duebook.llm.block_max import BlockMaxIndex, SparseVector
from duebook.llm.toxicity import ToxicityScorer, count_uses, toxicity_scores
from duebook.llm.toxicity_model import BagOfWords, Lexicon, split_words
from tests.llm.samples import documents, mutate_text, generate_prose, table
from tests.support import rows_of

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic placeholders for insults.
INSULTS = ["grrk", "zzât", "blorx"]


def sparse(row: np.ndarray) -> SparseVector:
    return SparseVector(np.flatnonzero(row), row[row > 0])


def test_index_returns_exact_neighbors_while_skipping_most_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 3, (900, 40)) * (rng.random((900, 40)) < 0.05)
    matrix[np.arange(900), np.arange(900) * 40 // 900] = 6
    matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    index = BlockMaxIndex(list(map(sparse, matrix)), 40, block_rows=15)
    calls = []
    score_block = index._score_block
    monkeypatch.setattr(
        index, "_score_block", lambda *a: calls.append(a) or score_block(*a)
    )

    for query in matrix[::9]:
        exact_cosines = (matrix @ query).round(12)
        rows, cosines = index.nearest(sparse(query), 7)
        assert rows.tolist() == np.argsort(-exact_cosines, kind="stable")[:7].tolist()
        assert cosines == pytest.approx(exact_cosines[rows])
    assert len(calls) < 100 * 60 / 5


def test_splits_words_on_any_punctuation():
    assert split_words("«Été», don’t—STOP!") == [
        w.encode() for w in ("été", "don", "t", "stop")
    ]


def test_bag_of_words_size_is_independent_of_text_length():
    bag, coverage = Lexicon([b"grrk", b"unused", b"blorx"])(
        "blorx la grrk blorx " * 50_000
    )
    assert (bag, coverage) == (BagOfWords((0, 2), (50_000, 100_000)), 0.75)


@pytest.mark.parametrize(("before", "after"), [(0, 200), (197, 2000), (20_000, 0)])
def test_clean_padding_does_not_dilute_coverage(before, after):
    text = "la " * before + "grrk la " * 4 + "la " * after
    assert Lexicon([b"grrk"])(text) == (BagOfWords((0,), (4,)), 0.02)


def test_partial_term_counts_sum_correctly_across_flushes():
    texts = [generate_prose(n, 30) for n in range(40)] + [""]
    labels = [n % 2 for n in range(41)]
    batches = pa.table({"label": labels, "text": texts}).to_batches(7)
    partial_counts = list(count_uses(iter(batches), terms_at_once=100))
    assert len(partial_counts) > 5 and max(map(len, partial_counts)) < 130

    for column, corpus in {"toxic": texts[1::2], "total": texts}.items():
        totals = Counter()
        for row in pa.Table.from_batches(partial_counts).to_pylist():
            totals[row["term"].encode()] += row[column]
        assert totals == Counter(
            term for text in corpus for term in set(split_words(text))
        )


def test_scores_edge_case_rows_and_returns_evidence_for_toxic_rows(spark):
    def make_text(n: int) -> str:
        return generate_prose(n, 40) + f" {INSULTS[n % 3].upper()}!" * (n % 5 == 0)

    edge_cases = [(200, None), (201, ""), (None, make_text(5)), (5, make_text(5))]
    edge_cases.append((202, generate_prose(1, 100_000) + " grrk"))
    docs_df = documents(spark, [*((n, make_text(n)) for n in range(200)), *edge_cases])
    labels = [
        *((n, int(n % 5 == 0)) for n in range(150)),
        (1, 1),
        (2, 0),
        (None, 1),
        (151, None),
    ]
    report = rows_of(
        ToxicityScorer().report(docs_df, table(spark, labels, LABEL_SCHEMA))
    )
    by_id = {row["doc_id"]: row for row in report}
    assert len(report) == 205
    assert [n for n in range(202) if by_id[n]["predicted"]] == list(range(0, 200, 5))
    assert (
        by_id[200]["score"] == by_id[201]["score"] < 0.01
        and by_id[200]["evidence"] == []
    )
    assert by_id[None]["score"] == by_id[5]["score"]
    assert by_id[202]["evidence"] == [{"doc_id": 0, "label": 1, "cosine": 1.0}]
    assert by_id[202]["predicted"] == 1


def test_lexicon_does_not_truncate_predictive_terms(spark):
    # Synthetic insults; each toxic example contains all of them in a different order.
    insults = [f"grrk{n:04}" for n in range(5000)]
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.permutation(insults)) for _ in range(6)]
    texts += [generate_prose(n, 40) for n in range(40)]
    docs_df = documents(spark, [*enumerate(texts), (99, " ".join(insults[-500:]))])
    labels_df = table(spark, [(n, int(n < 6)) for n in range(46)], LABEL_SCHEMA)
    (row,) = rows_of(ToxicityScorer().report(docs_df, labels_df).where("doc_id = 99"))
    assert row["predicted"] == 1 and row["evidence"]


def test_handles_empty_labels_and_documents(spark):
    empty_labels_df = table(spark, [], LABEL_SCHEMA)
    (row,) = rows_of(
        ToxicityScorer().report(documents(spark, [(1, "a")]), empty_labels_df)
    )
    assert (row["score"], row["predicted"]) == (0.25, 0)
    assert rows_of(ToxicityScorer().report(documents(spark, []), empty_labels_df)) == []


def test_held_out_accuracy_and_calibration(spark, data_root):
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pydict()
    true_labels = dict(zip(labels["doc_id"], labels["toxic"]))
    scored = rows_of(toxicity_scores(spark, str(data_root / "sf0.1")))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0) for r in scored
    )
    held_out = [
        (r["score"], true_labels.get(r["doc_id"])) for r in scored if r["held_out"]
    ]
    scores, toxic = np.array([pair for pair in held_out if pair[1] is not None]).T
    assert (
        toxic[scores >= 0.5].mean() >= 0.95
        and (scores[toxic == 1] >= 0.5).mean() >= 0.85
    )
    assert np.mean((scores - toxic) ** 2) < 0.02


def load_labelled_corpus(data_root) -> tuple[dict, dict, dict]:
    """Return the texts, all labels and the training labels, each keyed by document ID."""

    def read_column_by_id(table_name: str, column: str) -> dict:
        data = pq.read_table(data_root / "sf0.1" / f"{table_name}.parquet").to_pydict()
        return dict(zip(data["doc_id"], data[column]))

    texts = read_column_by_id("documents", "text")
    true_labels = read_column_by_id("labels", "toxic")
    return (
        texts,
        true_labels,
        {n: label for n, label in true_labels.items() if zlib.crc32(b"%d" % n) % 5},
    )


@pytest.mark.parametrize("changes", [0, 5], ids=["exact", "near"])
def test_large_groups_of_labelled_duplicates_do_not_reduce_recall(
    spark, data_root, changes
):
    texts, true_labels, train_labels = load_labelled_corpus(data_root)
    longest = sorted((texts[n] for n in train_labels if train_labels[n]), key=len)[-4:]
    # Generate 150 synthetic duplicates of each text.
    duplicates = {
        n: mutate_text(t, n, changes)
        for n, t in enumerate(longest * 150, max(texts) + 1)
    }
    labels_df = table(
        spark, (train_labels | dict.fromkeys(duplicates, 1)).items(), LABEL_SCHEMA
    )
    report = rows_of(
        ToxicityScorer().report(
            documents(spark, (texts | duplicates).items()), labels_df
        )
    )
    held_out = true_labels.keys() - train_labels.keys()
    confusion_matrix = Counter(
        (true_labels[r["doc_id"]], r["predicted"])
        for r in report
        if r["doc_id"] in held_out
    )
    tp = confusion_matrix[1, 1]
    fn = confusion_matrix[1, 0]
    fp = confusion_matrix[0, 1]
    assert tp / (tp + fn) >= 0.9 and tp / (tp + fp) >= 0.95


def test_detects_toxic_passage_in_long_text(spark, data_root):
    texts, true_labels, train_labels = load_labelled_corpus(data_root)
    passages = [
        texts[n] for n in true_labels.keys() - train_labels.keys() if true_labels[n]
    ]
    # Pad both sides of each passage with synthetic non-toxic words.
    padding = {size: " filler " * (size // 2) for size in (0, 2000, 20_000)}
    cases = dict(enumerate(product(padding, passages), max(texts) + 1))
    texts |= {
        n: padding[size] + text + padding[size] for n, (size, text) in cases.items()
    }
    labels_df = table(spark, train_labels.items(), LABEL_SCHEMA)
    report = rows_of(
        ToxicityScorer().report(documents(spark, texts.items()), labels_df)
    )
    flagged_ids = {row["doc_id"] for row in report if row["predicted"]}
    flagged_counts = Counter(size for n, (size, _) in cases.items() if n in flagged_ids)
    assert flagged_counts[20_000] == flagged_counts[2000] >= 0.9 * len(passages)
