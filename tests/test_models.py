"""Evaluate the models on holdout data and check for data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from duebook.models.forecast import CUT_OFF, collections_forecast, forecast_collections
from duebook.models.lateness import (
    days_late_model,
    late_payment_model,
    predict_days_late,
    predict_late_chance,
)
from duebook.models.segments import FEATURES, customer_segments, segment_customers
from duebook.plans.reports.measures import is_late
from duebook.sources.tables import read_ledger
from tests.support import assert_same_rows, rows_of, run_sql

TRAINING_FILTER = "due_date < DATE '2024-01-01'"


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def test_late_payment_model_outperforms_base_rate(spark, large_dir):
    pdf = late_payment_model(spark, large_dir).toPandas()
    labels = pdf.was_late
    probabilities = pdf.late_chance
    auc = (probabilities.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    train_df = read_ledger(spark, large_dir).where(TRAINING_FILTER)
    base_rate = train_df.agg(F.avg(is_late().cast("int"))).first()[0]
    assert len(pdf) > 5000 and probabilities.between(0, 1).all()
    assert auc >= 0.61
    assert ((probabilities - labels) ** 2).mean() < ((base_rate - labels) ** 2).mean()


def test_days_late_model_outperforms_mean_baseline(spark, large_dir):
    pdf = days_late_model(spark, large_dir).toPandas()
    train_df = read_ledger(spark, large_dir).where(
        f"{TRAINING_FILTER} AND settled_date IS NOT NULL"
    )
    mean_df = train_df.selectExpr(
        "avg(least(greatest(datediff(settled_date, due_date), 0), 90))"
    )
    baseline_mse = ((pdf.days_late - mean_df.first()[0]) ** 2).mean()
    assert len(pdf) > 5000 and pdf.predicted_days.between(0, 90).all()
    assert ((pdf.days_late - pdf.predicted_days) ** 2).mean() <= 0.98 * baseline_mse


@pytest.mark.parametrize("predict", [predict_late_chance, predict_days_late])
def test_predictions_have_no_target_leakage(spark, awkward_dir, tmp_path, predict):
    ledger = read_ledger(spark, awkward_dir)
    perturbed_outcomes = {
        "balance_allocated": F.expr(f"IF({TRAINING_FILTER}, balance_allocated, 0)"),
        "settled_date": F.expr(
            f"IF({TRAINING_FILTER}, settled_date, settled_date + 400)"
        ),
    }
    original_df = predict(ledger, f"{tmp_path}/real")
    perturbed_df = predict(ledger.withColumns(perturbed_outcomes), f"{tmp_path}/other")
    label_col, prediction_col = original_df.columns[1:]
    assert original_df.where(
        F.isnull(prediction_col) | F.isnan(prediction_col)
    ).isEmpty()
    assert_same_rows(perturbed_df.drop(label_col), rows_of(original_df.drop(label_col)))


@pytest.mark.parametrize("predict", [predict_late_chance, predict_days_late])
@pytest.mark.parametrize(
    "kept", ["false", "settled_date < due_date AND balance_allocated <= 0"]
)
def test_predicts_zero_without_late_training_rows(
    spark, awkward_dir, tmp_path, predict, kept
):
    ledger = read_ledger(spark, awkward_dir).where(f"NOT {TRAINING_FILTER} OR {kept}")
    assert {row[2] for row in predict(ledger, str(tmp_path)).collect()} == {0.0}


def test_segment_features(spark, data_dir):
    sql = """
        SELECT customer_id, ln(1 + greatest(sum(original_allocated), 0)) AS log_billed,
               ln(count(*)) AS log_rows,
               count(*) FILTER (balance_allocated > 0) / count(*) AS open_share,
               count(*) FILTER (balance_allocated > 0 OR settled_date > due_date) / count(*)
                   AS late_share
        FROM stored_ledger WHERE customer_id IS NOT NULL AND due_date < DATE '2024-12-31'
        GROUP BY customer_id"""
    assert_same_rows(
        customer_segments(spark, data_dir).drop("segment"), run_sql(sql, data_dir)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact(spark, data_root, scale):
    pdf = customer_segments(spark, str(data_root / scale)).toPandas()
    points = pdf[FEATURES].to_numpy()
    points = (points - points.mean(0)) / points.std(0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [points[pdf.segment == segment].mean(0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == pdf.segment).mean() >= 0.9
    assert squared_distances[pdf.index, pdf.segment].sum() <= 0.55 * (points**2).sum()


@pytest.mark.parametrize("count", [1, 7])
def test_customers_with_identical_features_share_a_segment(spark, count):
    customers = spark.range(count).withColumns(dict.fromkeys(FEATURES, F.lit(1.0)))
    assert [row.segment for row in segment_customers(customers).collect()] == [
        0
    ] * count


def test_forecast_outperforms_trailing_12_month_average(spark, large_dir):
    sql = """
        SELECT company_id, month_start::DATE AS month_start,
               coalesce(sum(settled_amount)
                        FILTER (date_trunc('month', settled_date) = month_start), 0)
                   AS actual,
               coalesce(sum(settled_amount)
                        FILTER (settled_date BETWEEN '2023-10-01' AND '2024-09-30'), 0) / 12
                   AS naive
        FROM stored_ledger,
             range(DATE '2024-10-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(month_start)
        WHERE company_id IS NOT NULL AND issue_date <= '2024-09-30'
        GROUP BY company_id, t.month_start"""
    expected = run_sql(sql, large_dir)
    rows = rows_of(collections_forecast(spark, large_dir))
    assert all(0 <= row["forecast"] < float("inf") for row in rows)
    naive_error = sum(abs(row.pop("naive") - float(row["actual"])) for row in expected)
    forecast_error = sum(
        abs(row.pop("forecast") - float(row["actual"])) for row in rows
    )
    assert_same_rows(rows, expected)
    assert forecast_error <= 0.9 * naive_error


def test_forecast_ignores_outcomes_after_cutoff(spark, data_dir):
    ledger = read_ledger(spark, data_dir)
    is_settled = F.col("settled_date") <= CUT_OFF
    outcome_cols = ("settled_date", "settled_amount", "net_amount", "balance_allocated")
    masked_df = ledger.withColumns(
        {name: F.when(is_settled, F.col(name)) for name in outcome_cols}
    )
    forecasts = (forecast_collections(df).drop("actual") for df in (ledger, masked_df))
    assert_same_rows(*map(rows_of, forecasts))
