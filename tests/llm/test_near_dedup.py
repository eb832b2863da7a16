from itertools import combinations

import numpy as np
import pyarrow.parquet as pq

from duebook.llm.minhash import InvertedIndex, MinHash
from duebook.llm.near_dedup import find_near_duplicates, near_duplicates
from tests.llm.samples import (
    documents,
    mutate_text,
    find_component_roots,
    generate_prose,
)
from tests.support import assert_same_rows, rows_of


def shingle_set(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def dedup_brute_force(rows: list[tuple]) -> list[dict]:
    shingles = {
        doc_id: shingle_set(text) for doc_id, text in rows if doc_id is not None
    }
    edges = (
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if left and 100 * len(left & right) >= 75 * len(left | right)
    )
    roots = find_component_roots(shingles, edges)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_set(text)),
            "component_id": roots.get(doc_id),
            "kept": roots.get(doc_id) == doc_id,
        }
        for doc_id, text in rows
    ]


def test_skip_merge_matches_brute_force_collision_count():
    signatures = np.random.default_rng(0).integers(0, 3, (200, 12)) * 256 + np.arange(
        12
    )
    index = InvertedIndex(signatures)
    for row, min_matches in enumerate(range(1, 13)):
        expected = np.flatnonzero(
            (signatures == signatures[row]).sum(axis=1) >= min_matches
        )
        assert (
            index.colliding(row, np.ones(200, bool), min_matches).tolist()
            == expected.tolist()
        )


def test_minhash_collisions_are_independent_and_match_jaccard_similarity():
    minhash, matches = MinHash(), []
    for seed in range(600):
        words = [f"w{seed}x{n}" for n in range(44)]
        pair = [
            minhash.signature(minhash.shingles(" ".join(words[:n]))) for n in (34, 44)
        ]
        matches.append(np.count_nonzero(pair[0] == pair[1]))
    assert abs(np.mean(matches) - 72) < 0.7 and 3.7 < np.std(matches) < 4.8
    assert min(matches) >= minhash.min_matches > 45


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(44)]
    long_text = generate_prose(1, 40_000)
    rows = [
        *enumerate(
            [None, "", " \t\n", None, "one two", "ONE\n two ", "two one", "É", "é"]
        ),
        *[
            (None, "one two"),
            (10, generate_prose(2, 50)),
            (10, generate_prose(2, 50)),
            (-3, generate_prose(2, 50)),
        ],
        *[
            (20, " ".join(words)),
            (21, " ".join(words[:34])),
            (22, " ".join(words[11:])),
        ],
        *[
            (30, long_text),
            (31, mutate_text(long_text, 1, 300)),
            (32, long_text[:100_000] + generate_prose(3, 20_000)),
        ],
    ]
    expected = dedup_brute_force(rows)
    assert [row["component_id"] for row in expected[-6:]] == [20, 20, 22, 30, 30, 32]
    assert_same_rows(find_near_duplicates(documents(spark, rows)), expected)


def test_handles_large_clusters_chains_and_shared_passages_across_blocks(
    spark, as_if_large
):
    tight_base = generate_prose(1, 120)
    loose_base = generate_prose(2, 120)
    passage = generate_prose(3, 90)
    chain_base = generate_prose(4, 400)
    texts = [
        *(mutate_text(tight_base, n, 1) for n in range(80)),
        *(mutate_text(loose_base, n, 2 + n % 3) for n in range(80)),
        *(f"{passage} {generate_prose(100 + n, 8 + n)}" for n in range(70)),
        *(" ".join(chain_base.split()[i : i + 80]) for i in range(0, 320, 8)),
        *[tight_base] * 30,
    ]
    rows = list(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))
    result_df = find_near_duplicates(documents(spark, rows), block_shingles=6000)
    assert_same_rows(result_df, dedup_brute_force(rows))


def test_duplicate_ids_with_different_texts_get_same_result(spark):
    rows = [
        (1, generate_prose(1, 30)),
        (2, generate_prose(2, 30)),
        (3, generate_prose(1, 30)),
        (3, generate_prose(2, 30)),
    ]
    actual = rows_of(find_near_duplicates(documents(spark, rows)))
    assert sorted((row["doc_id"], row["kept"]) for row in actual) == [
        *[(1, True), (2, True), (3, False), (3, False)]
    ]


def test_query_matches_brute_force(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pydict()
    expected = dedup_brute_force(list(zip(docs["doc_id"], docs["text"])))
    assert_same_rows(near_duplicates(spark, str(data_root / "sf0.001")), expected)
