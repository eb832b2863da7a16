"""Models that predict whether ledger rows will be paid late, and by how many days."""

from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.models.track_record import TrackRecordModel
from duebook.plans.reports.measures import is_late
from duebook.sources.scratch import create_work_folder
from duebook.sources.tables import read_ledger

MAX_DAYS_LATE = 90


def predict_late_chance(
    ledger: DataFrame,
    model_path: str,
    first_due: date = date(2024, 1, 1),
    last_due: date = date(2024, 11, 30),
) -> DataFrame:
    """Predict late payment probability for rows due in a period, training on rows due earlier."""
    scored = _fit_and_score(
        ledger.withColumn("label", is_late().cast("int")),
        LogisticRegression(family="binomial", regParam=1e-4, tol=1e-4),
        vector_to_array("probability")[1],
        model_path,
        first_due,
        last_due,
    )
    return scored.selectExpr(
        "ledger_id", "label = 1 AS was_late", "estimate AS late_chance"
    )


def predict_days_late(
    ledger: DataFrame,
    model_path: str,
    first_due: date = date(2024, 1, 1),
    last_due: date = date(2024, 9, 30),
) -> DataFrame:
    """Predict days late for settled rows due in a period, training on those due earlier."""

    def clamp_days(days: Column) -> Column:
        return F.least(F.greatest(days, F.lit(0)), F.lit(MAX_DAYS_LATE))

    settled = ledger.where(F.isnotnull("settled_date"))
    scored = _fit_and_score(
        settled.withColumn("label", clamp_days(F.datediff("settled_date", "due_date"))),
        LinearRegression(solver="normal", regParam=1e-3),
        clamp_days(F.col("prediction")),
        model_path,
        first_due,
        last_due,
    )
    return scored.selectExpr(
        "ledger_id", "label AS days_late", "estimate AS predicted_days"
    )


def _fit_and_score(
    labelled_df: DataFrame,
    estimator: Estimator,
    estimate_expr: Column,
    model_path: str,
    first_due: date,
    last_due: date,
) -> DataFrame:
    """Fit on rows due before the period, save the model, then reload it and score the period.

    With no training rows there is no evidence of lateness, so every estimate is 0.
    """
    train_df = labelled_df.where(F.col("due_date") < first_due)
    scoring_df = labelled_df.where(F.col("due_date").between(first_due, last_due))
    if train_df.isEmpty():
        return scoring_df.withColumn("estimate", F.lit(0.0))
    TrackRecordModel.fit(train_df, estimator).save(model_path)
    model = TrackRecordModel.load(labelled_df.sparkSession, model_path)
    return model.score(scoring_df).withColumn("estimate", estimate_expr)


def late_payment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late payment probability and outcome for rows due January to November 2024."""
    return predict_late_chance(
        read_ledger(spark, data_dir), create_work_folder(spark, "model")
    )


def days_late_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual days late for settled rows due January to September 2024."""
    return predict_days_late(
        read_ledger(spark, data_dir), create_work_folder(spark, "model")
    )
