import math

import numpy as np
import pytest

from duebook.llm.embedding_dedup import EmbeddingDedup, embedding_duplicates
from tests.llm.samples import find_component_roots, table, with_conflicting_columns
from tests.support import assert_same_rows, rows_of

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<double>")
    )


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_vectors(
    matrix: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=matrix.shape)
    orthogonal = l2_normalize(
        noise - (noise * matrix).sum(axis=1, keepdims=True) * matrix
    )
    return cosine * matrix + math.sqrt(1 - cosine**2) * orthogonal


def test_recall_against_brute_force_with_near_threshold_pairs_and_dense_clusters(
    spark, as_if_large
):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(600, 64)))
    clusters = (
        rotate_vectors(base_vectors[[n] * 400], cosine, rng)
        for n, cosine in enumerate((0.995, 0.945))
    )
    matrix = np.concatenate(
        [
            base_vectors,
            rotate_vectors(base_vectors, 0.901, rng),
            *clusters,
            base_vectors[[5] * 50],
        ]
    )
    is_similar = matrix @ matrix.T >= 0.9
    true_degrees = is_similar.sum(axis=1) - 1

    embeddings_df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    dedup = EmbeddingDedup(block_rows=150)
    report_df = dedup.report(embeddings_df)
    actual = report_df.toArrow().sort_by("vec_id")
    degrees = actual["n_links"].to_numpy()
    roots = actual["component_id"].to_pylist()
    assert (degrees <= true_degrees).all()
    for indices in np.split(np.arange(len(matrix)), [10, 1200, 1600, 2000]):
        assert degrees[indices].sum() >= 0.95 * true_degrees[indices].sum()
    true_roots = find_component_roots(
        range(len(matrix)), np.argwhere(np.triu(is_similar)).tolist()
    )
    assert all(true_roots[root] == true_roots[n] for n, root in enumerate(roots))
    assert np.mean([root == true_roots[n] for n, root in enumerate(roots)]) >= 0.97
    assert dedup.measure_recall(embeddings_df, report_df, 5000) == pytest.approx(
        degrees.sum() / true_degrees.sum()
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        *[(None, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1e300, 0.0])],
        *[(3, [0.91, 0.41]), (4, [0.7, 0.7]), (5, [-1.0, 0.0]), (6, [1.0, 0.0, 0.0])],
    ]
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in (*range(10, 17), None, 5, 6)),
        *[
            (1, 3, 1, True),
            (1, 3, 1, True),
            (2, 3, 1, False),
            (3, 4, 1, False),
            (4, 1, 1, False),
        ],
    ]
    report_df = EmbeddingDedup().report(make_embeddings_df(spark, rows))
    assert_same_rows(report_df, (dict(zip(COLUMNS, row)) for row in expected))


def test_empty_input_returns_no_rows(spark):
    assert rows_of(EmbeddingDedup().report(make_embeddings_df(spark, []))) == []


def test_query_returns_one_row_per_vector(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    embeddings_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    report_df = embedding_duplicates(spark, data_dir)
    assert (
        tuple(report_df.columns) == COLUMNS
        and report_df.count() == embeddings_df.count()
    )
    assert EmbeddingDedup().measure_recall(embeddings_df, report_df) >= 0.9
