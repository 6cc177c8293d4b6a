"""Shortest paths in a directed graph with positive edge costs."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from lanemark.operators.joins import skew_join
from lanemark.sources.scratch import materialize

_PATH_COLUMNS = ("origin", "target", "cost", "hops")


def find_shortest_paths(edges: DataFrame, requested_pairs: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` for each requested pair, and the fewest ``hops`` at that cost.

    Runs Bellman-Ford over edges ``(origin, target, cost)`` from all requested origins at once, extending only the paths
    that improved in the last iteration until none does. Once an origin has reached all its requested targets, its other
    paths are pruned if they cost at least as much as the most expensive of those targets. Paths are materialized to
    shared storage after every hop, so a lost executor requires recomputing at most one hop.
    """
    cost_type = edges.schema["cost"].dataType
    outgoing_edges = edges.select(
        F.col("origin").alias("via"), "target", F.col("cost").alias("onward_cost")
    )
    flagged_pairs = requested_pairs.select(
        "origin", "target", F.lit(True).alias("is_wanted")
    )
    paths = edges.withColumn("hops", F.lit(1)).select(*_PATH_COLUMNS)
    for hops in count(1):
        observation = Observation()
        is_new = F.col("hops") == hops
        best_paths = materialize(
            _prune_paths(paths, flagged_pairs).observe(
                observation, F.count_if(is_new).alias("improved")
            )
        )
        if not observation.get["improved"]:
            return best_paths.filter("is_wanted").select(*_PATH_COLUMNS)
        extended_paths = skew_join(
            best_paths.filter(is_new).withColumnRenamed("target", "via"),
            outgoing_edges,
            "via",
        )
        cost = (F.col("cost") + F.col("onward_cost")).cast(cost_type)
        paths = best_paths.select(*_PATH_COLUMNS).union(
            extended_paths.select("origin", "target", cost, F.col("hops") + 1)
        )


def _prune_paths(paths: DataFrame, flagged_pairs: DataFrame) -> DataFrame:
    cost = F.col("cost")
    is_requested = F.col("is_wanted")
    origin_window = Window.partitionBy("origin")
    best_path = F.min(F.when(cost.isNotNull(), F.struct("cost", "hops")))
    pairs = paths.unionByName(flagged_pairs, allowMissingColumns=True).groupBy(
        "origin", "target"
    )
    pairs = pairs.agg(
        best_path.alias("best"), (F.count("is_wanted") > 0).alias("is_wanted")
    )
    has_unreached_target = F.bool_or(is_requested & cost.isNull()).over(origin_window)
    is_candidate = has_unreached_target | (
        cost < F.max(F.when(is_requested, cost)).over(origin_window)
    )
    pairs = pairs.select("origin", "target", "best.*", "is_wanted").withColumn(
        "may_help", is_candidate
    )
    return pairs.filter(cost.isNotNull() & (is_requested | F.col("may_help"))).drop(
        "may_help"
    )
