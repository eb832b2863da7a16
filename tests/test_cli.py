"""Tests for CLI commands on decoded tables. See test_worked_example.py for the JSON commands."""

import pytest

from duebook.cli import find_queries, main
from duebook.definitions import build_sql_definition
from tests.support import assert_same_rows, run_sql


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    listed = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        listed.keys() == find_queries().keys() >= {"flat_ledger", "stream_monthly_cash"}
    )


def test_query_writes_result_to_parquet(spark, awkward_dir, tmp_path):
    assert (
        main(["query", "bill_summary", f"--data={awkward_dir}", f"--to={tmp_path}/out"])
        == 0
    )
    expected = run_sql(build_sql_definition("bill_summary"), awkward_dir)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("query nothing --data={data}", "no query"),
        ("apply --run=4 --data={data} --ledger={folder}", "no run 4"),
        ("export --ledger={folder} --to={folder}/csv", "no ledger"),
    ],
)
def test_invalid_arguments_exit_with_error(
    spark, awkward_dir, tmp_path, arguments, message
):
    with pytest.raises(SystemExit, match=message):
        main(arguments.format(data=awkward_dir, folder=tmp_path).split())
