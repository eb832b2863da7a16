"""Check that sketch-based estimates match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from duebook.plans.reports.estimates import (
    approx_amount_quantiles,
    approx_paying_customers,
    estimate_payers,
    find_frequent_customers,
    frequent_customers,
    sketch_payers,
)
from duebook.sources.tables import read_table
from tests.support import rows_of, run_sql


def test_paying_customers(spark, data_dir):
    exact_rows = run_sql(
        """
        WITH paid AS (
            SELECT *, date_trunc('month', settled_date)::DATE AS month_start FROM stored_ledger
            WHERE company_id + customer_id IS NOT NULL AND settled_amount > 0)
        SELECT m.company_id, m.month_start,
               count(*) FILTER (p.month_start = m.month_start) AS row_count,
               count(DISTINCT customer_id) FILTER (p.month_start = m.month_start) AS customers,
               count(DISTINCT customer_id) AS customers_12m
        FROM (SELECT DISTINCT company_id, month_start FROM paid) m JOIN paid p USING (company_id)
        WHERE date_diff('month', p.month_start, m.month_start) BETWEEN 0 AND 11
        GROUP BY ALL ORDER BY ALL""",
        data_dir,
    )
    rows = rows_of(
        approx_paying_customers(spark, data_dir).orderBy("company_id", "month_start")
    )
    for row, expected in zip(rows, exact_rows, strict=True):
        for column in ("customers", "customers_12m"):
            assert row.pop(column) == pytest.approx(
                expected.pop(column), rel=0.05, abs=2
            )
        assert row == expected


def test_payer_sketches_are_compact_and_mergeable(spark):
    ledger = spark.range(600_000).selectExpr(
        "1L AS company_id",
        "id % 400000 AS customer_id",
        "add_months(DATE '2024-01-15', int(id DIV 200000)) AS settled_date",
        "1 AS settled_amount",
    )
    sketches = sketch_payers(ledger)
    assert sketches.agg(F.max(F.length("sketch"))).first()[0] < 20_000
    rows = estimate_payers(sketches).orderBy("month_start").collect()
    assert [r.customers for r in rows] == pytest.approx([200_000] * 3, rel=0.03)
    assert [r.customers_12m for r in rows] == pytest.approx(
        [200_000, 400_000, 400_000], rel=0.03
    )


def test_amount_quantiles(spark, data_dir):
    sql = """SELECT company_id, list(balance_allocated ORDER BY balance_allocated) AS amounts
        FROM stored_ledger WHERE company_id IS NOT NULL AND balance_allocated > 0
        GROUP BY ROLLUP (company_id)"""
    amounts_by_company = {
        row["company_id"]: row["amounts"] for row in run_sql(sql, data_dir)
    }
    rows = rows_of(approx_amount_quantiles(spark, data_dir))
    assert len(rows) == len(amounts_by_company)
    for row in rows:
        amounts = amounts_by_company[row["company_id"]]
        n = len(amounts)
        assert row["row_count"] == n
        assert (row["least_amount"], row["greatest_amount"]) == (
            amounts[0],
            amounts[-1],
        )
        assert row["p50"] <= row["p90"] <= row["p99"]
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}"]
            tolerance = 0.002 * n + 1
            first = bisect_left(amounts, value) + 1
            last = bisect_right(amounts, value)
            assert (
                first <= last
                and first - tolerance <= n * percentile / 100 <= last + tolerance
            )


def assert_frequent_customers(actual_df, installments) -> None:
    non_null_df = installments.where("client_id IS NOT NULL")
    run_counts = dict(non_null_df.groupBy("run_no").count().collect())
    reported = {(row.run_no, row.customer_id): row for row in actual_df.collect()}
    for run_no, customer_id, count in (
        non_null_df.groupBy("run_no", "client_id").count().collect()
    ):
        row, n = reported.pop((run_no, customer_id), None), run_counts[run_no]
        if row is None:
            assert count < 0.002 * n
        else:
            assert row.run_records == n and count >= 0.001 * n >= abs(
                row.estimate - count
            )
    assert not reported


def test_frequent_customers(spark, data_dir):
    installments = read_table(spark, data_dir, "installment_feed")
    assert_frequent_customers(frequent_customers(spark, data_dir), installments)


def test_frequent_customers_when_cardinality_exceeds_sketch_capacity(spark):
    client_id_expr = (
        "CASE id % 3 WHEN 0 THEN -1 - int(sqrt(id % 20011)) ELSE id END AS client_id"
    )
    installments = spark.range(0, 300_000, 1, 5).selectExpr(
        "1L AS run_no", client_id_expr
    )
    assert_frequent_customers(find_frequent_customers(installments), installments)
