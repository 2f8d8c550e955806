"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from rillwork.session import materialize, materialized


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` (the smallest node in its component) for every non-root node that has an edge.

    ``input_edges`` has two non-null node columns. The edge count never increases, and the number of iterations is
    roughly logarithmic in the longest path. Neighbors are aggregated to their minimum and never collected. Each
    iteration is materialized in the shared directory, which also lets Spark split the skewed partition of a
    high-degree node.
    """
    node_cols = input_edges.columns
    oriented_edges = input_edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = materialize(oriented_edges.filter("high != low").distinct())
    while True:
        endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, below)")
        degrees = endpoints.groupBy("node").agg(
            F.min("below").alias("lowest"), count("*").alias("degree")
        )
        with materialized(degrees.filter(col("lowest").isNotNull())) as nodes:
            if nodes.filter("degree > 1").isEmpty():
                return edges.toDF("node", "root")
            edges = materialize(_small_star(_large_star(edges, nodes)))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = edges.join(nodes, col("low") == col("node"), "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to their minimum."""
    joined = edges.join(edges.groupBy("high").agg(F.min("low").alias("lowest")), "high")
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(
        source_node.alias("high"), col("lowest").alias("low")
    ).distinct()
