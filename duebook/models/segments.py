"""Customer segmentation by size and payment behaviour."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.plans.reports.measures import LEDGER_DATE, is_late, is_open
from duebook.sources.scratch import materialize
from duebook.sources.tables import read_ledger

FEATURES = ["log_billed", "log_rows", "open_share", "late_share"]


def build_customer_features(ledger: DataFrame, as_of: date = LEDGER_DATE) -> DataFrame:
    """Compute the four clustering features per customer from rows due before `as_of`."""
    billed = F.greatest(F.sum("original_allocated"), F.lit(0))
    return (
        ledger.where(F.isnotnull("customer_id") & (F.col("due_date") < as_of))
        .groupBy("customer_id")
        .agg(
            F.log1p(billed).alias("log_billed"),
            F.log(F.count("*")).alias("log_rows"),
            F.avg(is_open().cast("int")).alias("open_share"),
            F.avg(is_late().cast("int")).alias("late_share"),
        )
    )


def segment_customers(
    customers: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a `segment` column by running k-means on the standardized features."""
    customers = materialize(customers)
    if customers.count() < 2:
        return customers.withColumn("segment", F.lit(0))
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, seed=seed, maxIter=30, tol=0.01, predictionCol="segment"
        ),
    ]
    model = Pipeline(stages=stages).fit(customers)
    return model.transform(customers).select(*customers.columns, "segment")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments for choosing a collection strategy."""
    return segment_customers(build_customer_features(read_ledger(spark, data_dir)))
