"""Connected components for graphs that may contain long chains and high-degree nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from gridtally.operators.joins import attach
from gridtally.storage import materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each (`high`, `low`) edge into two (`node`, `neighbour`) rows, one per direction."""
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    return attach(
        edges.withColumnRenamed("low", "node"), min_neighbours, ["node"], "left"
    ).select("high", coalesce("least", "node").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (
        attach(edges, min_neighbours, ["high"])
        .selectExpr("IF(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    return (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("bool_or(neighbour < node) AND count(*) > 1").alias("inside_chain"))
        .filter("inside_chain")
        .isEmpty()
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to its component's root (the minimum node).

    `edges` must be distinct, with `high` > `low`. This is the alternating algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). Long chains converge in a
    logarithmic number of iterations, the edge count never grows, and the neighbours of a
    high-degree node are aggregated to their minimum rather than collected.
    """
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges
