"""Compare the generic operators with brute-force implementations on skewed inputs."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal
from functools import cache
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from duebook.operators import running
from duebook.operators.components import find_connected_components
from duebook.operators.conform import conform_to_schema
from duebook.operators.joins import skew_join
from duebook.operators.latest import keep_last_per_key
from duebook.operators.running import (
    running_count,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from duebook.operators.similarity import find_similar_pairs
from tests.support import assert_same_rows, executed_plan, rows_of

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have a null key."""
    key = F.when(F.col("id") % 2 == 1, F.col("id") % 101)
    value = F.when(F.col("id") % 7 != 0, F.xxhash64("id") % 1000)
    return spark.range(0, 20_000, 1, 8).withColumns({"key": key, "value": value})


@pytest.mark.parametrize("by", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, by):
    window = Window.partitionBy(*by).orderBy(F.desc("id"))
    expected = {
        "place": F.row_number().over(window),
        "sum": F.sum("value").over(window),
        "low": F.min("value").over(window),
        "high": F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    }
    actual = with_running_aggregates(
        skewed,
        by,
        [F.desc("id")],
        place=running_count(),
        sum=running_sum("value"),
        low=running_min("value"),
        high=running_max("value", include_own=False),
    )
    assert_same_rows(actual, rows_of(skewed.withColumns(expected)))


def test_running_aggregates_split_hot_key_into_balanced_partitions(skewed, monkeypatch):
    materialize = running.materialize
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(running, "materialize", spy_materialize)
    with_running_aggregates(skewed, ["key"], ["id"], place=running_count())
    partition_sizes = Counter(row["_slice"] for row in materialized_dfs[0].collect())
    assert max(partition_sizes.values()) < 0.2 * partition_sizes.total()


def test_running_aggregates_are_deterministic_after_shuffle_file_loss(spark, skewed):
    result_df = with_running_aggregates(
        skewed, ["key"], ["id"], place=running_count(), sum=running_sum("value")
    )
    before = Counter(result_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert Counter(result_df.collect()) == before


def test_keep_last_per_key_uses_partial_aggregation(skewed):
    latest_df = keep_last_per_key(skewed, ["key"], ["id"], copies=F.count("*"))
    assert latest_df.where("key IS NULL").select("id", "copies").collect() == [
        (19_998, 10_000)
    ]
    assert "partial_max_by" in executed_plan(latest_df)


def test_skew_join_lets_aqe_split_skewed_partitions(skewed, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = skewed.fillna({"key": -1})
    key_counts = df.groupBy("key").count()
    assert "skew=true" not in executed_plan(df.join(key_counts, "key", "left"))
    assert "skew=true" in executed_plan(skew_join(df, key_counts, ["key"]))

    configure({"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"})
    assert "ShuffledHashJoin(skew=true)" in executed_plan(
        skew_join(df, key_counts, ["key"])
    )


@pytest.mark.parametrize(("nulls_match", "matched"), [(False, 10_000), (True, 20_000)])
def test_skew_join_handles_null_keys(skewed, nulls_match, matched):
    key_counts = skewed.groupBy("key").count()
    assert (
        skew_join(skewed, key_counts, ["key"], "inner", nulls_match).count() == matched
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    nodes = random.Random(3).sample(range(-500, 500), 700)
    path = nodes[:300]
    star = nodes[300:690]
    cycle = nodes[690:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], n) for n in star),
        *zip(cycle, cycle[1:] + cycle),
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges * 2 + [(999, 999)], "a long, b long")
    )
    expected = [
        (n, min(component))
        for component in (path, star, cycle)
        for n in component
        if n != min(component)
    ]
    assert sorted(components_df.collect()) == sorted(expected)


@pytest.mark.parametrize("max_distance", [1, 2])
def test_similar_pairs_match_brute_force(spark, max_distance):
    @cache
    def levenshtein(a: str, b: str) -> int:
        if not a or not b:
            return len(a + b)
        substitution_cost = levenshtein(a[1:], b[1:]) + (a[0] != b[0])
        return min(
            substitution_cost, levenshtein(a[1:], b) + 1, levenshtein(a, b[1:]) + 1
        )

    rng = random.Random(4)
    texts = ["".join(rng.choices("abc", k=rng.randint(0, 7))) for _ in range(120)] + [
        "abca"
    ] * 60
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    pairs = (
        (i, j, levenshtein(a, b))
        for (i, a), (j, b) in combinations(enumerate(texts), 2)
    )
    expected = [pair for pair in pairs if pair[2] <= max_distance]
    assert (
        sorted(find_similar_pairs(df, max_distance, tile_size=8).collect()) == expected
    )


COLUMNS = {"kind": "varchar(4)", "amount": "decimal(5,2)", "day": "date"}


def conform_row(spark, *row):
    df = spark.createDataFrame([row], "kind string, amount string, day string")
    return conform_to_schema(
        df, COLUMNS, ["kind"], {"kind": ["PAY", "🏠🏠🏠🏠", "LONGER"]}
    ).first()


def test_conform_casts_and_rounds(spark):
    row = conform_row(spark, "🏠🏠🏠🏠", "-1.005", "2024-02-29")
    assert row == ("🏠🏠🏠🏠", Decimal("-1.01"), date(2024, 2, 29))
    assert conform_row(spark, "PAY", None, None) == ("PAY", None, None)


@pytest.mark.parametrize(
    ("row", "message"),
    [
        ((None, "1", None), "kind is missing"),
        (("pay", "1", None), "kind is none of"),
        (("LONGER", "1", None), "kind is longer than 4"),
        (("PAY", "999.995", None), "amount is no decimal"),
        (("PAY", "1", "2023-02-29"), "day is no date"),
    ],
)
def test_conform_raises_on_schema_violation(spark, row, message):
    with pytest.raises(Exception, match=message):
        conform_row(spark, *row)
