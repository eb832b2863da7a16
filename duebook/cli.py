"""The command line: load feeds, export or compact the ledger, and run any query."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

import duebook
from duebook import models, plans, streaming
from duebook.plans.intake.deliveries import refresh_from_files
from duebook.plans.load.combine import build_initial_ledger
from duebook.plans.load.database import upsert_runs
from duebook.plans.load.export import export_csv
from duebook.plans.load.refresh import apply_run
from duebook.schema import FEEDS
from duebook.session import get_session
from duebook.sinks.database import Database
from duebook.sinks.database_ledger import DatabaseLedger
from duebook.sinks.ledger import LedgerTable
from duebook.sources.tables import read_feeds, read_ledger, read_runs

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_SIGNATURE = {"spark": SparkSession, "data_dir": str, "return": DataFrame}
_DATABASE_HELP = "use the ledger in the database that spark.duebook.database.url names"


def find_queries() -> dict[str, Query]:
    """Every public function of the job packages that maps `(spark, data_dir)` to a DataFrame."""
    found = {}
    packages = (models, plans, streaming)
    walks = (pkgutil.walk_packages(p.__path__, f"{p.__name__}.") for p in packages)
    for module in chain.from_iterable(walks):
        for name, value in vars(importlib.import_module(module.name)).items():
            own = inspect.isfunction(value) and value.__module__ == module.name
            if own and name[0] != "_" and value.__annotations__ == _QUERY_SIGNATURE:
                found[name] = value
    return found


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)
    return options.command(options) or 0


def _load(options: argparse.Namespace) -> int:
    """Load JSON feed files into the ledger. The status is 1 if any delivery was rejected."""
    spark = get_session()
    database = Database.from_settings(spark) if options.database else None
    locations = (getattr(options, feed) for feed in FEEDS)
    report = refresh_from_files(spark, *locations, options.ledger, database=database)
    print(f"deliveries: {report.accepted} loaded, {report.rejected} rejected")
    return int(report.rejected > 0)


def _seed(options: argparse.Namespace) -> None:
    """Start a ledger from the rows of stored_ledger, unless it has been started already."""
    _open_ledger(options).seed(
        build_initial_ledger(read_ledger(get_session(), options.data))
    )


def _apply(options: argparse.Namespace) -> None:
    """Apply one run of the decoded feed tables to the ledger."""
    spark = get_session()
    runs = [run for run in read_runs(spark, options.data) if run.run_no == options.run]
    if not runs:
        raise SystemExit(f"there is no run {options.run} in feed_runs")
    feeds = read_feeds(spark, options.data)
    if options.database:
        upsert_runs(_open_ledger(options), feeds, runs)
    else:
        apply_run(spark, feeds, runs[0], options.ledger)


def _export(options: argparse.Namespace) -> None:
    """Write the whole ledger as ordered CSV files."""
    ledger = (
        _open_ledger(options)
        if options.database
        else _open_existing_ledger(options.ledger)
    )
    export_csv(ledger.read(), options.to, options.portuguese)


def _view(options: argparse.Namespace) -> None:
    """Create a view of the database's ledger with Portuguese column names."""
    DatabaseLedger(Database.from_settings(get_session())).create_portuguese_view(
        options.name
    )


def _compact(options: argparse.Namespace) -> None:
    """Rewrite the ledger in key order, and list the folders that it no longer needs."""
    ledger = _open_existing_ledger(options.ledger)
    ledger.compact()
    print(*ledger.unused_parts(), sep="\n")


def _list(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in sorted(find_queries().items()):
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run a query on a folder of input tables."""
    query = find_queries().get(options.name)
    if query is None:
        raise SystemExit(f"there is no query {options.name}; see 'duebook list'")
    result = query(get_session(), options.data)
    if options.to:
        result.write.parquet(options.to)
    else:
        result.show(truncate=False)


def _open_ledger(options: argparse.Namespace) -> LedgerTable | DatabaseLedger:
    if options.database:
        return DatabaseLedger(
            Database.from_settings(get_session()), repeatable_ids=True
        )
    return LedgerTable(get_session(), options.ledger)


def _open_existing_ledger(path: str) -> LedgerTable:
    ledger = LedgerTable(get_session(), path)
    if not ledger.exists():
        raise SystemExit(f"there is no ledger at {path}")
    return ledger


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("duebook", description=duebook.__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(function: Callable) -> argparse.ArgumentParser:
        name = function.__name__.lstrip("_")
        own = commands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        own.set_defaults(command=function)
        return own

    def on_either_ledger(function: Callable) -> argparse.ArgumentParser:
        own = command(function)
        place = own.add_mutually_exclusive_group(required=True)
        place.add_argument("--ledger", help="folder of the Parquet ledger")
        place.add_argument("--database", action="store_true", help=_DATABASE_HELP)
        return own

    load = command(_load)
    for feed in FEEDS:
        load.add_argument(
            f"--{feed}", required=True, help="a JSON file or a folder of them"
        )
    load.add_argument(
        "--ledger", required=True, help="folder for the ledger, staging and reports"
    )
    load.add_argument("--database", action="store_true", help=_DATABASE_HELP)

    on_either_ledger(_seed).add_argument(
        "--data", required=True, help="folder of input tables"
    )

    apply = on_either_ledger(_apply)
    apply.add_argument("--data", required=True, help="folder of input tables")
    apply.add_argument("--run", required=True, type=int, help="the run_no to apply")

    export = on_either_ledger(_export)
    export.add_argument("--to", required=True, help="a new folder")
    export.add_argument(
        "--portuguese", action="store_true", help="write Portuguese headers"
    )

    command(_view).add_argument("name")
    command(_compact).add_argument("--ledger", required=True)
    command(_list)

    query = command(_query)
    query.add_argument("name")
    query.add_argument("--data", required=True, help="folder of input tables")
    query.add_argument(
        "--to", help="a new folder for the result; without it, a preview is shown"
    )
    return parser
