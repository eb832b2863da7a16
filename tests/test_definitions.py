"""Check that every query with a reference SQL definition returns the same rows as that SQL."""

from contextlib import nullcontext

import pytest

from duebook.definitions import build_sql_definition
from duebook.plans.audit.allocation import (
    allocation_audit,
    cent_drift_report,
    cent_exact_allocation,
    receipt_weight_audit,
)
from duebook.plans.audit.anomalies import (
    balance_breaks,
    duplicate_bills,
    installment_gaps,
    receipt_outliers,
)
from duebook.plans.audit.bridge import settlement_bridge
from duebook.plans.audit.changes import (
    ledger_column_changes,
    settlement_resets,
    stale_category_rows,
    upsert_actions,
)
from duebook.plans.audit.controls import (
    fallback_usage,
    run_control_totals,
    unmatched_feed_rows,
)
from duebook.plans.audit.digest_limits import row_key_collisions, unnoticed_changes
from duebook.plans.audit.profile import ledger_profile
from duebook.plans.audit.reconciliation import payments_vs_statements, receipt_matching
from duebook.plans.intake.checks import resent_feed_files
from duebook.plans.load.combine import flat_ledger, ledger_batch, ledger_digests
from duebook.plans.load.history import ledger_history
from duebook.plans.load.rows import base_rows, ext_rows, pay_rows, payment_lines
from duebook.plans.reports.accounts import (
    customer_account_lines,
    oldest_first_application,
)
from duebook.plans.reports.balances import (
    bill_summary,
    due_schedule,
    monthly_roll_forward,
    receivables_aging,
)
from duebook.plans.reports.cash import collection_vintages, daily_cash_by_account
from duebook.plans.reports.categories import (
    category_rollup,
    conformed_labels,
    cost_center_cube,
)
from duebook.plans.reports.customers import (
    customer_identity_groups,
    customer_master,
    similar_customer_names,
)
from duebook.plans.reports.debtors import (
    audit_sample,
    debtor_concentration,
    top_debtors,
)
from duebook.plans.reports.delinquency import roll_rates
from duebook.plans.reports.lateness import late_streaks, payment_delay_stats
from duebook.plans.reports.lookups import (
    lookup_by_date_range,
    lookup_by_document,
    lookup_by_key_or_customer,
)
from duebook.streaming.balances import stream_customer_exposure, stream_monthly_cash
from duebook.streaming.files import stream_delivery_readiness
from duebook.streaming.ledger import stream_ledger_upsert
from duebook.streaming.payments import stream_new_receipts, stream_payment_match
from tests.support import (
    assert_same_rows,
    planned_as_if_large,
    run_sql,
    run_concurrently,
)

QUERIES = [
    flat_ledger,
    resent_feed_files,
    base_rows,
    payment_lines,
    pay_rows,
    ext_rows,
    ledger_digests,
    ledger_batch,
    upsert_actions,
    ledger_history,
    ledger_column_changes,
    settlement_resets,
    stale_category_rows,
    run_control_totals,
    unmatched_feed_rows,
    fallback_usage,
    settlement_bridge,
    row_key_collisions,
    unnoticed_changes,
    allocation_audit,
    cent_exact_allocation,
    receipt_weight_audit,
    cent_drift_report,
    payments_vs_statements,
    receipt_matching,
    balance_breaks,
    receipt_outliers,
    lookup_by_key_or_customer,
    lookup_by_document,
    lookup_by_date_range,
    duplicate_bills,
    installment_gaps,
    conformed_labels,
    customer_master,
    customer_identity_groups,
    similar_customer_names,
    ledger_profile,
    bill_summary,
    receivables_aging,
    monthly_roll_forward,
    due_schedule,
    category_rollup,
    cost_center_cube,
    top_debtors,
    debtor_concentration,
    payment_delay_stats,
    late_streaks,
    daily_cash_by_account,
    customer_account_lines,
    oldest_first_application,
    collection_vintages,
    roll_rates,
    audit_sample,
    stream_ledger_upsert,
    stream_delivery_readiness,
    stream_new_receipts,
    stream_monthly_cash,
    stream_customer_exposure,
    stream_payment_match,
]


@pytest.fixture(scope="module")
def results(request, spark, data_dir, awkward_dir):
    """Run the selected queries, forcing large-data query plans for the edge-case dataset."""
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_queries = dict.fromkeys(
        item.callspec.params["query"] for item in module_items
    )
    with planned_as_if_large(spark) if data_dir == awkward_dir else nullcontext():
        return run_concurrently(spark, data_dir, selected_queries)


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_sql_definition(results, data_dir, query):
    expected = run_sql(build_sql_definition(query.__name__), data_dir)
    assert expected, "an empty result proves nothing"
    actual = results[query].result()
    assert_same_rows(actual, expected)
    assert list(actual[0]) == list(expected[0])
