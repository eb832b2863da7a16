"""Check the physical plan properties that the jobs rely on to scale."""

import re
from collections import Counter

import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from duebook.models.track_record import TrackRecordModel
from duebook.plans.audit.reconciliation import receipt_matching
from duebook.plans.load.combine import build_ledger
from duebook.plans.load.rows import flatten_feeds
from duebook.plans.reports.balances import receivables_aging
from duebook.plans.reports.cash import daily_cash_by_account
from duebook.plans.reports.debtors import top_debtors
from duebook.plans.reports.lookups import (
    lookup_by_date_range,
    lookup_by_key_or_customer,
)
from duebook.session import SETTINGS
from duebook.sources.tables import FEED_TABLE_NAMES, Feeds, read_ledger, read_tables
from tests.support import executed_plan

pytestmark = pytest.mark.usefixtures("as_if_large")

FORBIDDEN_PLAN_PATTERN = (
    "CartesianProduct|NestedLoop|SinglePartition|EvalPython|MapInArrow"
)


@pytest.fixture(scope="module")
def rows(spark, awkward_dir):
    return flatten_feeds(Feeds(*read_tables(spark, awkward_dir, *FEED_TABLE_NAMES)))


@pytest.fixture(autouse=True)
def whole_scan_details(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def test_flattening_does_not_shuffle(rows):
    for df in rows:
        assert "Exchange" not in executed_plan(df)


def test_build_ledger_uses_two_equi_joins_and_no_python_udfs(rows):
    plan = executed_plan(build_ledger(rows))
    assert plan.count("SortMergeJoin") == 2 and not re.search(
        FORBIDDEN_PLAN_PATTERN, plan
    )


def test_hash_join_avoids_sorting_wide_rows_when_build_partitions_fit(rows, configure):
    sort_merge_rows = Counter(build_ledger(rows).collect())
    threshold_key = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    configure({threshold_key: SETTINGS[threshold_key]})
    plan = executed_plan(build_ledger(rows))
    assert plan.count("ShuffledHashJoin") == 2 and plan.count(" Sort [") == 4
    assert Counter(build_ledger(rows).collect()) == sort_merge_rows


@pytest.mark.parametrize("query", [lookup_by_date_range, lookup_by_key_or_customer])
def test_lookups_avoid_cartesian_and_nested_loop_joins(spark, awkward_dir, query):
    assert not re.search(
        FORBIDDEN_PLAN_PATTERN, executed_plan(query(spark, awkward_dir))
    )


def test_key_lookups_apply_semi_join_before_aggregation(spark, awkward_dir):
    plan = executed_plan(lookup_by_key_or_customer(spark, awkward_dir))
    aggregate_input_plan = plan.split("partial_min(ledger_id")[1]
    assert re.search(
        "BroadcastHashJoin.*LeftSemi", aggregate_input_plan.split("Exchange")[0]
    )


def test_scoring_uses_broadcast_joins_for_low_cardinality_features(spark, awkward_dir):
    ledger = read_ledger(spark, awkward_dir).withColumn("label", F.col("ledger_id") % 7)
    plan = executed_plan(TrackRecordModel.fit(ledger, LinearRegression()).score(ledger))
    assert plan.count("BroadcastHashJoin") == 4 and "SortMergeJoin" not in plan


def test_receipt_matching_shuffles_once(spark, awkward_dir):
    assert executed_plan(receipt_matching(spark, awkward_dir)).count("Exchange") == 1


def test_top_debtors_uses_partial_window_group_limit(spark, awkward_dir):
    assert re.search(
        "WindowGroupLimit.*Partial", executed_plan(top_debtors(spark, awkward_dir))
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward_dir):
    cash_plan = executed_plan(daily_cash_by_account(spark, awkward_dir))
    assert "net_amount" in cash_plan and "bank_movements" not in cash_plan
    aging_plan = executed_plan(receivables_aging(spark, awkward_dir))
    assert (
        "PushedFilters: [IsNotNull(balance_allocated)" in aging_plan
        and "customer_name" not in aging_plan
    )
