"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.operators.joins import skew_join
from lanemark.sources.scratch import Workspace


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component, given ``node, other`` edges.

    The number of iterations grows with the logarithm of the component size rather than with its diameter. Each step is
    a min aggregation and a skew-tolerant join, so no node's neighbours are collected in one task. The result of each
    iteration is materialized.
    """
    directed_edges = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("root"),
    )
    directed_edges = work.store(
        directed_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = work.store(_small_star(_large_star(directed_edges)))
    return directed_edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = skew_join(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = skew_join(edges, _min_neighbours(edges), "node")
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).count() == 0
