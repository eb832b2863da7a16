"""Payment prediction for ledger rows using target-encoded payment history."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.money import null_as_zero
from duebook.operators.joins import skew_join, broadcast_if_small
from duebook.schema import BILL_KEY
from duebook.sources.scratch import materialize

# The entities (subjects) to target-encode, mapped to their key columns.
SUBJECTS = {
    "customer": ("customer_id",),
    "bill": BILL_KEY,
    "company": ("company_id",),
    "terms": ("condition_type",),
}

# Smoothing pseudo-count that shrinks subjects with little history towards the global mean.
PRIOR_ROWS = 10


@dataclass(frozen=True)
class TrackRecordModel:
    """A small regression on target encodings: each subject's past deviation from the mean `label`.

    The encodings are stored in a lookup table per subject `kind` and joined at scoring time, so
    the model scales to any number of customers. Unseen subjects are encoded as 0.
    """

    records: DataFrame
    regression: PipelineModel

    @classmethod
    def fit(cls, train_df: DataFrame, estimator: Estimator) -> "TrackRecordModel":
        """Fit the model on ledger rows with a `label` column.

        Training features are computed out-of-fold, excluding each row's own quarter. Otherwise
        the row's label would leak into its features and the regression would overfit to them.
        """
        df = train_df.withColumn("quarter", F.trunc("due_date", "quarter"))
        global_mean = df.agg(F.avg("label")).first()[0]
        # The window runs over a subject's quarterly aggregates, not its individual rows.
        window = Window.partitionBy("kind", "subject")
        residual_sum = F.sum("excess").over(window)
        smoothed_count = F.sum("rows").over(window) + PRIOR_ROWS
        quarterly = materialize(
            _with_subjects(df)
            .select(
                F.posexplode(F.array(*SUBJECTS)).alias("kind", "subject"),
                "quarter",
                "label",
            )
            .groupBy("kind", "subject", "quarter")
            .agg(
                F.sum(F.col("label") - global_mean).alias("excess"),
                F.count("*").alias("rows"),
            )
            .select(
                "kind",
                "subject",
                "quarter",
                (residual_sum / smoothed_count).alias("deviation"),
                (
                    (residual_sum - F.col("excess")) / (smoothed_count - F.col("rows"))
                ).alias("elsewhere"),
            ),
            partition_by=["kind"],
        )
        out_of_fold = quarterly.drop("deviation").withColumnRenamed(
            "elsewhere", "deviation"
        )
        examples = materialize(
            _with_features(df, out_of_fold).select("label", *SUBJECTS)
        )
        assembler = VectorAssembler(inputCols=list(SUBJECTS), outputCol="features")
        return cls(
            quarterly.groupBy("kind", "subject").agg(
                F.max("deviation").alias("deviation")
            ),
            Pipeline(stages=[assembler, estimator]).fit(examples),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrackRecordModel":
        return cls(
            spark.read.parquet(f"{path}/records"),
            PipelineModel.load(f"{path}/regression"),
        )

    def save(self, path: str) -> None:
        self.records.write.partitionBy("kind").parquet(f"{path}/records")
        self.regression.save(f"{path}/regression")

    def score(self, df: DataFrame) -> DataFrame:
        """Add the regression's output columns. Only the subjects' key columns are read."""
        return self.regression.transform(_with_features(df, self.records))


def _with_subjects(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.xxhash64(F.lit(name), *key_cols)
            for name, key_cols in SUBJECTS.items()
        }
    )


def _with_features(df: DataFrame, encodings: DataFrame) -> DataFrame:
    """Add each subject's `deviation` as a feature, joining on the other columns of `encodings`.

    Low-cardinality kinds are the ones with hot keys. Their lookups are broadcast to avoid a shuffle.
    """
    join_keys = [
        name for name in encodings.columns if name not in ("kind", "deviation")
    ]
    row_counts = dict(encodings.groupBy("kind").count().collect())
    df = _with_subjects(df)
    for kind, name in enumerate(SUBJECTS):
        lookup = broadcast_if_small(
            encodings.where(F.col("kind") == kind).drop("kind"), row_counts[kind]
        )
        df = skew_join(df.withColumnRenamed(name, "subject"), lookup, join_keys)
        df = df.withColumn(name, null_as_zero("deviation")).drop("subject", "deviation")
    return df
