import math
from collections import Counter

import pytest

from duebook.llm.mixing import MixtureSpec, source_mix
from tests.llm.samples import table, with_conflicting_columns
from tests.support import rows_of


def make_corpus_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "doc_id long, source string, text string")
    )


def compute_reference_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        budget_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in uncapped
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s in uncapped
            if budget_per_weight * weights[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {s: budget_per_weight * weights[s] for s in uncapped}
        capped |= newly_capped
    return capped


def assert_matches_target_mix(report: list[dict]) -> None:
    sizes = Counter()
    for row in report:
        sizes[row["source"]] += row["size"]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_reference_targets(
        sizes, {s: (5, 2, 1)[n % 3] for n, s in enumerate(sorted_sources)}
    )
    for source, target in targets.items():
        source_rows = [row for row in report if row["source"] == source]
        rate = target / (sizes[source] or 1)
        for row in source_rows:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (
                row["copies"] in (math.floor(rate), math.ceil(rate))
                and row["copies"] <= 3
            )
            assert row["taken"] == row["size"] * row["copies"]
        stddev = math.sqrt(
            sum(row["size"] ** 2 for row in source_rows) * (rate % 1) * (1 - rate % 1)
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target) <= 4 * stddev + 1e-6
        )


def test_handles_edge_case_rows_skewed_source_and_cascading_caps(spark, as_if_large):
    rows = [
        *((n, "hot", "w " * (n % 40)) for n in range(3000)),
        *(
            (3000 + n, source, "a b\tc")
            for n, source in enumerate(["Z", "a", "é", None] * 60)
        ),
        *[
            (-1, "empty", None),
            (-2, "empty", ""),
            (None, "a", "no id"),
            (-3, "long", "w " * 9000),
        ],
        *[(-4, "Z", "twice"), (-4, "Z", "twice")],
    ]
    docs_df = make_corpus_df(spark, rows)
    report = rows_of(MixtureSpec().report(docs_df))
    assert len(report) == len(rows)
    assert_matches_target_mix(report)

    mixed_df = MixtureSpec().apply(docs_df.repartition(3))
    assert mixed_df.columns == docs_df.columns
    expected_counts = Counter(
        row["doc_id"] for row in report for _ in range(row["copies"])
    )
    assert (
        Counter(row["doc_id"] for row in rows_of(mixed_df) if row["size"] == "mine")
        == expected_counts
    )


def test_weights_table_with_budget_exceeding_all_caps(spark):
    docs_df = make_corpus_df(
        spark, [(1, "a", "x y"), (2, None, "x"), (3, "unlisted", "x")]
    )
    weights_df = table(
        spark, [("a", 1.0), (None, 9.0), ("gone", 5.0)], "source string, weight double"
    )
    report = rows_of(MixtureSpec(weights_df, max_repeats=2, scale=50).report(docs_df))
    assert {row["doc_id"]: row["copies"] for row in report} == {1: 2, 2: 2, 3: 0}


def test_query_matches_target_mix(spark, data_root):
    assert_matches_target_mix(rows_of(source_mix(spark, str(data_root / "sf0.01"))))
