"""Check that byte-range reads match whole-file reads regardless of split boundaries."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from duebook.sources.feed_files import read_records, summarize_archive
from duebook.sources.landing import list_feed_files, unpack_archive
from duebook.sources.splitter import split_files
from duebook.sources.tables import read_table
from tests.awkward import BODIES
from tests.plain_json import open_body, parse
from tests.support import assert_same_rows, rows_of

_SPECIAL_CHARACTERS = '"\\[]{},: é\n1'
_TEXTS = st.text(_SPECIAL_CHARACTERS, max_size=6)
_VALUES = st.recursive(
    st.none() | st.integers() | _TEXTS,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(_TEXTS, inner, max_size=3),
    max_leaves=8,
)


@st.composite
def documents(draw) -> str:
    """Generate feed documents, about half of them with one character replaced or deleted."""
    data = draw(st.lists(_VALUES, max_size=4) | _VALUES)
    members = [("data", data), (draw(_TEXTS), draw(_VALUES))]
    text = json.dumps(dict(draw(st.permutations(members))), ensure_ascii=False)
    if draw(st.booleans()):
        index = draw(st.integers(0, len(text) - 1))
        return (
            text[:index]
            + draw(st.text(_SPECIAL_CHARACTERS, max_size=1))
            + text[index + 1 :]
        )
    return text


def split(
    spark, folder, bodies: list[str | bytes], **options
) -> list[tuple[str, list]]:
    for index, body in enumerate(bodies):
        (folder / f"{index:04}.json").write_bytes(
            body.encode() if isinstance(body, str) else body
        )
    listing = list_feed_files(spark, {"payments": str(folder)})
    records_df = split_files(listing, record="text", **options)
    results_by_file = {}
    for row in records_df.orderBy("file_id", "record_pos").collect():
        _, records = results_by_file.setdefault(row.file_id, (row.status, []))
        if row.record_pos is not None:
            assert row.record_pos == len(records)
            records.append(parse(row.record))
    return list(results_by_file.values())


@pytest.mark.parametrize("range_bytes", [1, 2, 7, 4096])
def test_edge_case_documents(spark, tmp_path, range_bytes):
    assert split(spark, tmp_path, BODIES, range_bytes=range_bytes) == [
        *map(open_body, BODIES)
    ]


def test_records_and_escapes_that_span_many_ranges(spark, tmp_path):
    bodies = [json.dumps({"data": ["\\" * 700, "x" * 70_000, 1]})]
    assert split(spark, tmp_path, bodies, range_bytes=500) == [*map(open_body, bodies)]


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    bodies=st.lists(documents(), min_size=40, max_size=40),
    range_bytes=st.integers(1, 20),
)
def test_random_documents(spark, tmp_path_factory, bodies, range_bytes):
    actual = split(
        spark, tmp_path_factory.mktemp("random"), bodies, range_bytes=range_bytes
    )
    assert actual == [*map(open_body, bodies)]


def test_record_limit_does_not_apply_to_fields_outside_data(spark, tmp_path):
    large_values = [
        "x" * 500,
        [["x"] * 500],
        {"a": {"b": [1.5, None] * 500}, "c": "y" * 500},
    ]
    valid = [
        json.dumps({"before": value, "data": [1, 2], "after": value})
        for value in large_values
    ]
    malformed = [text[:-30] for text in valid] + [valid[1].replace('"x"]', '"x",]', 1)]
    actual = split(spark, tmp_path, valid + malformed, range_bytes=64, record_limit=100)
    assert actual == [("ok", [1, 2])] * 3 + [("bad_json", [])] * 4


def test_oversized_record_raises_error_with_file_name(spark, tmp_path):
    body = json.dumps({"data": [1, "x" * 500]})
    with pytest.raises(Exception, match=r"record 1 of .*0000\.json is too large"):
        split(spark, tmp_path, [body], range_bytes=16, record_limit=100)


def test_invalid_utf8_fails_only_affected_file(spark, tmp_path):
    actual = split(
        spark, tmp_path, [b'{"data": ["\xff"]}', '{"data": [1, 2]}'], range_bytes=16
    )
    assert actual == [("bad_json", []), ("ok", [1, 2])]


def test_all_read_modes_return_same_records(spark, data_dir, tmp_path):
    archive_df = read_table(spark, data_dir, "feed_files")
    listing = list_feed_files(
        spark, unpack_archive(archive_df, str(tmp_path / "a [b] 100%"))
    )
    baseline_df, *other_dfs = (
        records_df.withColumn("record", F.to_json("record"))
        for records_df in (
            summarize_archive(archive_df, lambda df: df),
            summarize_archive(archive_df, lambda df: df, range_bytes=5000),
            read_records(listing),
            read_records(listing, range_bytes=5000),
        )
    )
    expected = rows_of(baseline_df)
    for other_df in other_dfs:
        assert_same_rows(other_df, expected)
