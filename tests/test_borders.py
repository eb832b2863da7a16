"""Boundary tests for audits and reports, checked against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql.types import StructType

from duebook.plans.audit.allocation import allocate_exactly
from duebook.plans.audit.anomalies import find_balance_breaks, find_installment_gaps
from duebook.plans.audit.bridge import build_settlement_bridge
from duebook.plans.audit.digest_limits import (
    find_key_collisions,
    find_undetected_changes,
)
from duebook.plans.reports.balances import age_balances
from duebook.plans.reports.debtors import (
    classify_debtors,
    list_top_debtors,
    sample_monetary_units,
)
from duebook.plans.reports.lateness import find_late_streaks
from duebook.sources.tables import FEED_TABLE_NAMES, SCHEMAS, Feeds

KEY = {"company_id": 1, "bill_id": 1, "installment_id": 1}


def table(spark, name: str, rows):
    """Build a DataFrame with sequential IDs from 0. Rows default to the same installment key."""
    schema = StructType.fromDDL(SCHEMAS[name])
    records = [
        {schema.names[0]: n, "run_no": 1, **KEY, **row} for n, row in enumerate(rows)
    ]
    return spark.createDataFrame(records, schema).coalesce(1)


def ledger(spark, rows):
    return table(spark, "stored_ledger", rows)


def feeds(spark, installments, payments=(), statements=()) -> Feeds:
    inputs = zip(FEED_TABLE_NAMES, (installments, payments, statements))
    return Feeds(*(table(spark, name, rows) for name, rows in inputs))


def owing(amount, days_overdue: int | None = 1, **more) -> dict:
    due_date = (
        None if days_overdue is None else date(2024, 12, 31) - timedelta(days_overdue)
    )
    return {"balance_allocated": Decimal(amount), "due_date": due_date, **more}


def split(**rates) -> list[dict]:
    entries = (
        (name, None if rate is None else Decimal(rate)) for name, rate in rates.items()
    )
    return [
        {"financial_category_id": n, "financial_category_rate": rate}
        for n, rate in entries
    ]


def lines(df, columns: str) -> list[str]:
    return [" ".join(map(str, row)) for row in df.select(columns.split()).collect()]


def test_aging_buckets_include_upper_bound(spark):
    ages = (0, 1, 30, 31, 60, 61, 90, 91, None)
    rows = [
        *(owing(2**n, age) for n, age in enumerate(ages)),
        owing(-11, 500),
        owing(0, 900),
    ]
    columns = "not_due days_1_30 days_31_60 days_61_90 over_90 undated credits total oldest_days"
    assert lines(age_balances(ledger(spark, rows)), columns) == [
        "1.00 6.00 24.00 96.00 128.00 256.00 -11.00 500.00 91"
    ]


def test_tiers_change_when_preceding_cumulative_share_reaches_80_and_95_percent(spark):
    def get_tiers(*balances: str) -> list[str]:
        rows = [owing(amount, customer_id=-n) for n, amount in enumerate(balances)]
        return lines(
            classify_debtors(ledger(spark, rows)).orderBy("place"), "customer_id tier"
        )

    assert get_tiers("80", "15", "2.5", "2.5") == ["0 A", "-1 B", "-3 C", "-2 C"]
    assert get_tiers("79.99", "15", "3", "2.01") == ["0 A", "-1 A", "-2 B", "-3 C"]


def test_samples_row_whose_cumulative_balance_equals_sampling_point(spark):
    rows = map(owing, ("24999.99", "0.01", "49999.99", "-5", "100000.01", "49999.99"))
    sample_df = sample_monetary_units(ledger(spark, rows)).orderBy("ledger_id")
    assert lines(sample_df, "ledger_id cumulative hits") == [
        "1 25000.00 1",
        "4 175000.00 3",
    ]


def test_allocates_remainder_to_earlier_entry_on_tie(spark):
    rows = [
        {"original_amount": Decimal("-2.01"), "receipts_categories": split(a=50, b=50)},
        {
            "original_amount": Decimal("0.05"),
            "receipts_categories": split(a=0, b=None, c=-20),
        },
    ]
    shares_df = allocate_exactly(table(spark, "installment_feed", rows))
    assert lines(
        shares_df.orderBy("record_id", "entry_pos"), "allocated plain_share adjustment"
    ) == [
        *("-1.01 -1.01 0.00", "-1.00 -1.01 0.01"),
        *("0.02 0.00 0.02", "0.02 0.00 0.02", "0.01 -0.01 0.02"),
    ]


def test_balance_break_must_exceed_five_cents_per_row(spark):
    gaps = [(1, "0.05"), (2, "0.06"), (3, "0.10"), (3, "0"), (4, "-0.06")]
    rows = [
        {"installment_id": n, "original_allocated": Decimal(gap)} for n, gap in gaps
    ]
    breaks = lines(find_balance_breaks(ledger(spark, rows)), "installment_id problem")
    assert sorted(breaks) == ["2 closed_without_cash", "4 over_settled"]


def test_missing_installments_are_gaps_but_do_not_break_late_streak(spark):
    balances = {3: 1, 4: 1, 5: 0, 6: 1, 9: 1, 10: 1}
    rows = [owing(amount, installment_id=n) for n, amount in balances.items()]
    rows = ledger(spark, [*rows, owing(1, 0, installment_id=11)])
    assert lines(
        find_late_streaks(rows), "first_installment streak_length ongoing"
    ) == ["6 3 True"]
    assert sorted(lines(find_installment_gaps(rows), "gap_from gap_to")) == [
        "1 2",
        "7 8",
    ]


def test_top_debtors_breaks_ties_by_id_and_excludes_balances_due_today(spark):
    rows = [*(owing(5, customer_id=n) for n in range(20)), owing(99, 0, customer_id=19)]
    top_debtors_df = list_top_debtors(ledger(spark, rows)).orderBy("place")
    assert lines(top_debtors_df, "customer_id share") == [
        f"{n} 0.05" for n in range(10)
    ]


def test_key_collisions_include_shifted_nulls_but_not_duplicate_keys(spark):
    stored_df = ledger(
        spark, [{"company_id": None, "category_id": "a"}, {"category_id": "a"}]
    )
    records = [
        {"receipts_categories": split(a=100), **key} for key in ({}, {"bill_id": None})
    ]
    feed_df, manual_df = (
        table(spark, "installment_feed", rows) for rows in (records[:1], records * 2)
    )
    collisions_df = find_key_collisions(stored_df, feed_df, manual_df).orderBy("key_no")
    columns = (
        "company_id bill_id key_count stored_uses feed_uses manual_uses last_run_no"
    )
    assert lines(collisions_df, columns) == ["None 1 2 1 0 0 None", "1 None 2 0 0 2 1"]


def test_reports_undetected_change_in_every_run_containing_it(spark):
    customer_versions = [("a|b", None), ("a|b", ""), ("a|b", ""), ("a", "b|")]
    records = [
        {"run_no": n, "client_name": name, "client_document_number": tax_id}
        | {"receipts_categories": split(a=100)}
        for n, (name, tax_id) in enumerate(customer_versions, 1)
    ]
    changes_df = find_undetected_changes(ledger(spark, []), feeds(spark, records))
    assert sorted(lines(changes_df, "run_no column_name change_kind held_value")) == [
        *(
            "2 customer_tax_id null_to_empty None",
            "3 customer_tax_id null_to_empty None",
        ),
        *("4 customer_name other a|b", "4 customer_tax_id other None"),
    ]


def test_settlement_bridge_computes_each_step(spark):
    def make_payment(amount: str, movements: int = 1, **key) -> dict:
        bank_movements = [{"financial_categories": split(a=100)}] * movements
        return {
            "receipts": [
                {"net_amount": Decimal(amount), "bank_movements": bank_movements}
            ],
            **key,
        }

    statement_installments = [{"id": 1, "receipts": [{"net_receipt": Decimal(50)}]}]
    input_feeds = feeds(
        spark,
        [{"receipts_categories": split(a=40, A=50, b=10)}],
        [
            make_payment("7"),
            make_payment("100", movements=2),
            make_payment("0.005", bill_id=2),
        ],
        [{"bill_receivable_id": 1, "installments": statement_installments}],
    )
    steps = "received weighting unmatched superseded reused from_statements settled"
    assert lines(build_settlement_bridge(input_feeds), steps) == [
        "107.01 100.00 0.01 7.00 200.00 5.00 405.00"
    ]
