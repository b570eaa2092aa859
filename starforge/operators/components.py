"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Long paths shrink geometrically and the number of edges never grows. No step collects a node's
neighbours or a component's nodes in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import prepare_skew_join
from starforge.session import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum node in its component. Root nodes are omitted.

    `input_edges` has two columns, the endpoints of an undirected edge.
    """
    endpoint_columns = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_columns).alias("high"),
        F.least(*endpoint_columns).alias("low"),
    )
    edges = edges.filter(F.col("high") != F.col("low"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = edges.join(min_neighbours, "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(_min_neighbours(edges), "high")
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_skew_join(
        edges.groupBy("high").agg(F.min("low").alias("lowest")), ["high"]
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has degree 1 or is the lower endpoint of all of its edges."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"),
        F.bool_or(F.col("end") == "high").alias("points_down"),
    )
    return nodes.filter("points_down AND degree > 1").isEmpty()
