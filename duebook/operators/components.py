"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).

The edge count never grows, adjacency lists are never collected, and a chain of n nodes converges
in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.joins import skew_join
from duebook.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to `root`, its component's lowest node."""
    node_cols = edges.columns
    edges = edges.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    edges = materialize(edges.where(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _lowest_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(edges, _lowest_neighbours(edges, "low"), ["low"])
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the lowest of them."""
    joined = skew_join(edges, _lowest_neighbours(edges, "high"), ["high"])
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("is_high") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.where("unsettled").isEmpty()
