"""Connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `component`, the smallest node in its connected component.

    `edges` has two columns of the same type. The smallest node of each component gets no row.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star around its smallest node. Paths
    shrink geometrically, the edge count never grows, and adjacency lists are never collected.
    """
    node_cols = edges.columns
    oriented_edges = edges.filter(col(node_cols[0]) != col(node_cols[1])).select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    oriented_edges = materialize(oriented_edges.distinct())
    while not _has_converged(oriented_edges):
        oriented_edges = materialize(
            _small_star(materialize(_large_star(oriented_edges)))
        )
    return oriented_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its lowest neighbour."""
    joined = skew_join(edges, _lowest_neighbours(edges), ["high"])
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has degree 1."""
    degrees = (
        edges.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg(
            count("*").alias("n_links"),
            bool_or(col("end") == "high").alias("has_lower"),
        )
    )
    return degrees.filter(col("has_lower") & (col("n_links") > 1)).isEmpty()
