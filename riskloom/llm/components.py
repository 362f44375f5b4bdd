"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Both steps aggregate to find each node's minimum neighbour and then run a salted join, so the edges
of a high-degree node never all land in one task. Each step halves the length of chains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, greatest, least

from riskloom.operators.skew import balanced_lookup, detect_hot_keys
from riskloom.runtime import checkpoint_dataframe


def _orient_edges(edges: DataFrame) -> DataFrame:
    src, dst = edges.columns
    oriented_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("neighbour")
    )
    return oriented_edges.filter("node != neighbour")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "neighbour")
    joined_df = balanced_lookup(edges, min_neighbours, ["neighbour"], ["node"], "left")
    return joined_df.selectExpr(
        "node", "coalesce(smallest, neighbour) AS neighbour"
    ).distinct()


def _small_star(edges: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges)
    joined_df = balanced_lookup(
        edges, min_neighbours, ["node"], ["neighbour"], hot=hot_keys
    )
    return _orient_edges(
        joined_df.select("neighbour", "smallest").union(min_neighbours)
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "inline(array(struct(node, true AS leaf), struct(neighbour AS node, false AS leaf)))"
    )
    degrees = endpoints.groupBy("node").agg(
        bool_or("leaf").alias("leaf"), count("*").alias("edges")
    )
    return degrees.filter("leaf AND edges > 1").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``.

    A component is identified by its smallest node, which has no row of its own in the result.
    """
    edges = checkpoint_dataframe(_orient_edges(input_edges).distinct())
    while not _is_star_forest(edges):
        # Large-star never increases a node's out-degree, so hot keys can be detected on its checkpointed input.
        edges = checkpoint_dataframe(
            _small_star(_large_star(edges), detect_hot_keys(edges, key="node"))
        )
    return edges.withColumnRenamed("neighbour", "component")
