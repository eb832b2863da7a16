from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from duebook.definitions import build_sql_definition
from duebook.llm.exact_dedup import (
    DigestIndex,
    exact_duplicates,
    create_temp_index,
    text_digest,
)
from tests.llm.samples import documents, generate_prose
from tests.support import assert_same_rows, executed_plan, rows_of, run_sql

LONG_TEXT = generate_prose(1, 100_000)
EDGE_CASE_ROWS = [
    *[
        (2, None),
        (1, ""),
        (3, " "),
        (4, "\t\r\n"),
        (5, "a  b\n"),
        (6, "a\x0bb "),
        (7, "a b"),
    ],
    *[
        (8, "twice"),
        (8, "twice"),
        (None, "twice"),
        (None, "no id"),
        (9, LONG_TEXT),
        (10, LONG_TEXT + "x"),
    ],
]


def collect_keep_ids(report_df) -> dict:
    return {row["doc_id"]: row["keep_id"] for row in rows_of(report_df)}


def test_reports_and_drops_duplicates_in_edge_case_rows(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    index = create_temp_index(spark)
    normalized_texts = [
        "",
        "",
        " ",
        " ",
        "a b ",
        "a b ",
        *(text for _, text in EDGE_CASE_ROWS[6:]),
    ]
    keep_ids = [1, 1, 3, 3, 5, 5, 7, 8, 8, 8, None, 9, 10]
    expected = (
        {
            "doc_id": doc_id,
            "keep_id": keep_id,
            "group_size": normalized_texts.count(text),
            "kept": doc_id == keep_id,
            "text_sha256": sha256(text.encode()).hexdigest(),
        }
        for (doc_id, _), text, keep_id in zip(
            EDGE_CASE_ROWS, normalized_texts, keep_ids
        )
    )
    assert_same_rows(index.add(docs_df), expected)
    expected_deduped_df = documents(
        spark, [EDGE_CASE_ROWS[i] for i in (1, 2, 4, 6, 7, 10, 11, 12)]
    )
    assert_same_rows(index.drop_copies(docs_df), rows_of(expected_deduped_df))


def test_index_persists_across_jobs_and_is_not_shuffled_in_join(
    spark, tmp_path, as_if_large
):
    path = tmp_path / "it's an index"
    DigestIndex(spark, str(path), buckets=3).add(
        documents(spark, [(5, "old"), (6, "other")])
    )
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    index = DigestIndex(spark, str(path))
    batch_df = documents(spark, [(1, "old"), (3, "x"), (2, "x")])
    assert (
        collect_keep_ids(index.add(batch_df))
        == collect_keep_ids(index.add(batch_df))
        == {1: 5, 2: 2, 3: 2}
    )
    assert index.buckets == 3 and index.entries().count() == 3

    plan = executed_plan(index.unseen(batch_df.select(text_digest())))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1

    index.compact_to(str(tmp_path / "compact"), buckets=1)
    (file,) = (tmp_path / "compact").glob("*.parquet")
    digests = sorted(sha256(text).digest() for text in (b"old", b"other", b"x"))
    assert pq.read_table(file)["digest"].to_pylist() == digests


def test_empty_input_returns_no_rows(spark):
    assert rows_of(create_temp_index(spark).add(documents(spark, []))) == []


def test_query_matches_sql_definition(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = run_sql(build_sql_definition("exact_duplicates"), data_dir)
    assert_same_rows(exact_duplicates(spark, data_dir), expected)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_keeps_one_row_per_text_with_unique_duplicate_and_null_ids(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("duebook.operators.joins.MAX_BROADCAST_ROWS", broadcast_rows)
    expected_rows = [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (3, "d"),
        (4, "e"),
        (None, "f"),
        (None, "g"),
    ]
    duplicate_rows = [
        (5, "a"),
        (2, "a"),
        (4, "e"),
        (6, "b"),
        (6, "c"),
        (None, "a"),
        (None, "f"),
    ]
    deduped_df = create_temp_index(spark).drop_copies(
        documents(spark, duplicate_rows + expected_rows)
    )
    assert_same_rows(deduped_df, rows_of(documents(spark, expected_rows)))


def test_texts_with_unique_ids_are_not_shuffled_or_rehashed(spark):
    docs_df = documents(spark, [(n, f"text {n % 5}") for n in range(20)])
    deduped_df = create_temp_index(spark).drop_copies(docs_df)
    plan = executed_plan(deduped_df)
    assert "hashpartitioning" not in plan and "sha2" not in plan
    assert sorted(row["doc_id"] for row in rows_of(deduped_df)) == [0, 1, 2, 3, 4]
