"""Test helpers for running queries and comparing their results."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def planned_as_if_large(spark: SparkSession) -> Iterator[None]:
    """Plan small inputs as if large: keep many partitions, assume no join side fits in memory."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings), patch(
        "duebook.sinks.published.NARROW_FROM_BYTES", 0
    ):
        yield


def run_concurrently(
    spark: SparkSession, data_dir: str, queries: Iterable
) -> dict[Callable, Future]:
    """Return a future of each query's rows. Run concurrently, as small queries mostly wait."""
    with ThreadPoolExecutor(5) as pool:
        return {
            q: pool.submit(lambda query: rows_of(query(spark, data_dir)), q)
            for q in queries
        }


def rows_of(frame: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return frame.toArrow().to_pylist()


def run_sql(sql: str, data_dir: str | Path) -> list[dict]:
    """Run SQL in DuckDB over the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that the rows are equal as multisets. Only floats are compared with a tolerance."""
    actual = rows_of(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    if actual and expected:
        assert sorted(actual[0]) == sorted(expected[0])

    def sort_key(row: dict) -> list[tuple]:
        values = (row[name] for name in sorted(row))
        return [
            (False, 0) if v is None or isinstance(v, float) else (True, v)
            for v in values
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatches = {
            n: (actual_row[n], expected_row[n])
            for n in expected_row
            if not _values_match(actual_row[n], expected_row[n])
        }
        assert (
            not mismatches
        ), f"{mismatches} in {expected_row}; {len(actual)} rows for {len(expected)}"
    assert len(actual) == len(expected), f"{len(actual)} rows for {len(expected)}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def executed_plan(frame: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
