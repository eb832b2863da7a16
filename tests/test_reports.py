"""Check reports that cannot be expressed in SQL against brute-force reference results."""

import math
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from duebook.definitions import build_sql_definition
from duebook.plans.audit.lumps import group_unmatched_receipts, lumped_receipt_matching
from duebook.plans.audit.reconciliation import pair_receipts
from duebook.plans.reports.cash import bill_effective_yield
from duebook.plans.reports.delinquency import (
    compute_default_probabilities,
    eventual_default,
)
from duebook.plans.reports.lookups import lookup
from duebook.schema import RUN_KEY
from duebook.sources.tables import read_ledger
from tests.support import assert_same_rows, executed_plan, rows_of, run_sql

STATES = ["current", "late_30", "late_60", "late_90", "default", "closed"]


def test_default_probabilities_match_markov_chain_limit(spark, data_dir):
    transition_matrices = defaultdict(lambda: np.zeros((6, 6)))
    for row in run_sql(build_sql_definition("roll_rates"), data_dir):
        transition = STATES.index(row["from_state"]), STATES.index(row["to_state"])
        transition_matrices[row["company_id"]][transition] = row["rate"]
    balances = defaultdict(list)
    for row in run_sql(
        f"{build_sql_definition('bill_states')} WHERE month_end = '2024-12-31'",
        data_dir,
    ):
        balances[row["company_id"], row["state"]].append(row["balance"])

    expected = []
    for company, rates in transition_matrices.items():
        observed = rates.any(axis=1)
        rates[4] = np.eye(6)[4]
        probs = np.linalg.matrix_power(rates, 2**16)[:, 4]
        for state, prob in zip(
            np.array(STATES)[observed].tolist(), probs[observed].tolist()
        ):
            state_balances = balances[company, state]
            expected.append(
                {"company_id": company, "state": state, "default_chance": prob}
                | {"bill_count": len(state_balances), "balance": sum(state_balances)}
                | {"balance_at_risk": float(sum(state_balances)) * prob}
            )
    assert_same_rows(eventual_default(spark, data_dir), expected)


def test_states_in_closed_cycle_have_zero_default_probability(spark):
    transitions = [
        ("current", "late_30", 3),
        ("late_30", "current", 2),
        ("late_60", "late_30", 1),
        ("late_60", "late_60", 4),
        ("late_60", "late_90", 2),
        ("late_60", "default", 1),
        ("default", "closed", 9),
    ]
    df = spark.createDataFrame(
        transitions, "from_state string, to_state string, moves long"
    )
    result_df = compute_default_probabilities(
        df.selectExpr("*", "1L AS company_id", "0.00 AS balance")
    )
    actual = dict(result_df.select("state", "default_chance").collect())
    assert actual == {"current": 0.0, "late_30": 0.0, "late_60": 0.25, "default": 1.0}


def test_effective_yields_match_bisection(spark, data_dir):
    sql = f"""
        SELECT company_id, bill_id, sum(original_amount) AS billed, flatten(list(flows)) AS flows
        FROM (SELECT company_id, bill_id, installment_id, original_amount,
                     list([net_amount::DOUBLE, payment_date - issue_date]) AS flows
              FROM ({build_sql_definition("latest_installments")})
              JOIN ({build_sql_definition("latest_receipts")}) USING (company_id, bill_id, installment_id)
              WHERE balance_amount = 0 AND original_amount > 0 AND net_amount > 0
                AND payment_date > issue_date
              GROUP BY ALL)
        GROUP BY ALL"""
    expected = run_sql(sql, data_dir)
    for bill in expected:
        amounts, days = np.array(bill.pop("flows")).T
        low, high = -60.0, 60.0
        for _ in range(100):
            mid = (low + high) / 2
            too_low = np.logaddexp.reduce(np.log(amounts) - days * mid) > math.log(
                bill["billed"]
            )
            low, high = (mid, high) if too_low else (low, mid)
        bill |= {"receipt_count": len(amounts), "daily_factor": math.exp(low)}
    assert_same_rows(bill_effective_yield(spark, data_dir), expected)


def test_effective_yield_raises_when_not_converged(spark, data_root, monkeypatch):
    monkeypatch.setattr("duebook.plans.reports.cash._MAX_NEWTON_STEPS", 1)
    with pytest.raises(Exception, match="still moved"):
        rows_of(bill_effective_yield(spark, str(data_root / "sf0.01")))


def run_reconciliation(
    spark, payments: list[tuple], statements: list[tuple]
) -> list[tuple]:
    """Return the status, statement position and fee for each (amount, day) payment."""

    def to_receipts_struct(receipts: list[tuple]) -> tuple:
        dates = [
            None if day is None else date(2024, 1, 1) + timedelta(day)
            for _, day in receipts
        ]
        return [Decimal(amount) for amount, _ in receipts], dates

    receipts_type = "struct<amounts: array<decimal(17,6)>, dates: array<date>>"
    schema = " long, ".join(
        [*RUN_KEY, f"payment {receipts_type}, statement {receipts_type}"]
    )
    df = spark.createDataFrame(
        [(1, 1, 1, 1, to_receipts_struct(payments), to_receipts_struct(statements))],
        schema,
    )
    result_df = (
        group_unmatched_receipts(pair_receipts(df))
        .where("side = 'payment'")
        .orderBy("receipt_pos")
    )
    return result_df.select("status", "statement_pos", "fee").collect()


UNEXPLAINED = ("unexplained", None, None)


@pytest.mark.parametrize(
    ("payments", "statements", "expected"),
    [
        ([(70, 9), (30, 0)], [(100, 11)], [("lumped", 0, 0)] * 2),
        (
            [(70, 0), (30, 1), (500, 2)],
            [(95, None)],
            [("lumped", 0, 5)] * 2 + [UNEXPLAINED],
        ),
        (
            [(60, 0), (45, 0), (50, 0)],
            [(95, 1), (57, 0)],
            [("fee", 1, 3)] + [("lumped", 0, 0)] * 2,
        ),
        ([(100, 0), (-100, 1), (90, 2), (80, 3)], [(170, 1)], [("lumped", 0, 0)] * 4),
        (
            [(70, 0), (30, 2), (-45, 1)],
            [(100, 3)],
            [("lumped", 0, 0)] * 2 + [UNEXPLAINED],
        ),
        ([(70, 0), (30, 2), (-45, 1)], [(100, 13)], [UNEXPLAINED] * 3),
        ([(70, 0), (30, 50)], [(100, 1)], [("lumped", 0, 0)] * 2),
        ([(70, 0), (30, 11)], [(95, 1)], [("lumped", 0, 5)] * 2),
        ([(70, 0), (30, 12)], [(95, 1)], [UNEXPLAINED] * 2),
        ([(70, 0), (30, None)], [(100, 23)], [UNEXPLAINED] * 2),
        ([(70, 0), (30, 1)], [(100, 40)], [UNEXPLAINED] * 2),
        ([(70, 5), (30, 6)], [(100, 1)], [UNEXPLAINED] * 2),
        ([(100, 0)], [(101, 0), (50, 0)], [UNEXPLAINED]),
        ([(15, 0)], [(0, 0)], [UNEXPLAINED]),
        ([(100, 0)], [], [UNEXPLAINED]),
    ],
)
def test_reconciles_lumped_payments_fees_and_delays(
    spark, payments, statements, expected
):
    assert run_reconciliation(spark, payments, statements) == expected


@pytest.mark.parametrize(
    ("lump", "statement", "fee"),
    [
        ([(70, 0), (30, 4)], (100, 5), 0),
        ([(50, 0), (25, 2), (25, 4)], ("99.98", 5), Decimal("0.02")),
        ([(50, 0), (25, 2)], (100, 5), None),
        ([(70, 0), (30, 4)], (100, 15), None),
        ([(70, 0), (30, 4)], (100, -1), None),
    ],
)
def test_matches_non_contiguous_subsets_among_many_payments(
    spark, lump, statement, fee
):
    unrelated = [(1000 + n, 1 + n % 2 * 2) for n in range(60)]
    expected = [UNEXPLAINED if fee is None else ("lumped", 0, fee)] * len(lump)
    assert (
        run_reconciliation(spark, lump + unrelated, [statement])
        == expected + [UNEXPLAINED] * 60
    )


def test_searches_larger_subsets_after_small_matches_reduce_candidates(spark):
    lumped_payments = [(700, 0), (30, 2), (41, 0), (52, 0), (63, 2), (74, 2)]
    unrelated = [(1000 + n, 1) for n in range(28)]
    expected = [("lumped", 1, 0)] * 2 + [("lumped", 0, 0)] * 4 + [UNEXPLAINED] * 28
    assert (
        run_reconciliation(spark, lumped_payments + unrelated, [(230, 3), (730, 3)])
        == expected
    )


def test_each_unmatched_receipt_is_reported_exactly_once(spark, data_dir):
    unmatched_sql = f"""
        SELECT run_no, company_id, bill_id, installment_id, replace(status, '_only', '') AS side,
               coalesce(payment_pos, statement_pos) AS receipt_pos, amount
        FROM ({build_sql_definition("receipt_matching")}) WHERE status <> 'paired'"""
    expected = run_sql(unmatched_sql, data_dir)
    rows = rows_of(lumped_receipt_matching(spark, data_dir))
    assert_same_rows(
        ({name: row[name] for name in expected[0]} for row in rows), expected
    )

    groups = defaultdict(list)
    for row in rows:
        if row["status"] != "unexplained":
            groups[tuple(row[name] for name in (*RUN_KEY, "statement_pos"))].append(row)
    assert any(len(group) > 2 for group in groups.values())
    for group in groups.values():
        *payments, statement = sorted(group, key=lambda row: row["side"])
        assert [row["side"] for row in payments] == ["payment"] * statement[
            "payment_count"
        ]
        assert (
            sum(row["amount"] for row in payments) - statement["amount"]
            == statement["fee"]
        )
        assert Decimal("-0.02") <= statement["fee"] <= 20
        day_gap = statement["day_gap"] or 0
        assert day_gap <= 10 and (day_gap >= -10 or statement["fee"] <= Decimal("0.02"))


@pytest.mark.parametrize(
    ("criteria", "condition"),
    [
        ({"key": [1]}, "company_id = 1"),
        ({"key": [1, 2, 3]}, "company_id = 1 AND bill_id = 2 AND installment_id = 3"),
        ({"document": "Cessão  "}, "document_number IN ('CESSÃO', 'cessao')"),
        (
            {"customer": 1, "settled": (None, None)},
            "customer_id = 1 AND settled_date IS NOT NULL",
        ),
        ({"due": (date(2024, 12, 31), None)}, "due_date >= '2024-12-31'"),
    ],
)
def test_lookup_matches_sql_filter(spark, awkward_dir, criteria, condition):
    expected = run_sql(f"FROM stored_ledger WHERE {condition}", awkward_dir)
    assert expected
    assert_same_rows(lookup(read_ledger(spark, awkward_dir), **criteria), expected)


def test_lookup_pushes_filters_down_to_parquet_scan(spark, awkward_dir):
    result_df = lookup(read_ledger(spark, awkward_dir), customer=7)
    assert "EqualTo(customer_id,7)" in executed_plan(result_df)
