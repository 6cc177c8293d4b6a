"""Candidate generation for a similarity join, pairing tiles of bounded size rather than individual sets.

The functions take *nodes* with columns ``node``, ``size``, ``copies``, ``family`` and ``prefix``. Two nodes can only
match if their prefixes share a shingle. The result is a table of *tile pair assignments*: one row for each node and
each pair of tiles (``low``, ``high``) in which it is compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanemark.operators.joins import skew_join
from lanemark.operators.sequences import SLICE_COLUMN, add_window_columns

# A set occupies one slot in a tile, plus one more per this many shingles.
_SHINGLES_PER_TILE_SLOT = 2048
# The tiles that contain a shingle are sorted in slices, keyed by this many leading bits of the tile id.
_SLICE_BITS = 10
_NO_CLUSTER = -1


def assign_tiles(nodes: DataFrame, slots_per_tile: int) -> DataFrame:
    """Hash-partition each family into as many tiles as it needs. ``is_crowded`` flags families with several tiles."""
    nodes = skew_join(
        nodes, _find_oversized_groups(nodes, "family", slots_per_tile), "family", "left"
    )
    tile = F.xxhash64("family", F.pmod(F.xxhash64("node"), "tiles"))
    return nodes.withColumns({"tile": tile, "is_crowded": F.isnotnull("tiles")}).drop(
        "tiles"
    )


def assign_cluster_tiles(
    nodes: DataFrame, roots: DataFrame, slots_per_tile: int
) -> DataFrame:
    """Reassign tiles, given the ``root`` of nodes known to be connected.

    A cluster that exceeds one tile becomes its own family and is identified by the ``crowd`` column.
    """
    nodes = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    large_clusters = _find_oversized_groups(nodes, "root", slots_per_tile).select(
        "root", F.col("root").alias("crowd")
    )
    nodes = skew_join(nodes, large_clusters, "root", "left").withColumn(
        "family", F.coalesce("crowd", "family")
    )
    return assign_tiles(
        nodes.drop("root").fillna({"crowd": _NO_CLUSTER}), slots_per_tile
    )


def assign_all_tile_pairs(nodes: DataFrame) -> DataFrame:
    """Assign nodes to tile pairs so that every candidate pair of nodes is compared exactly once."""
    postings = nodes.withColumn("shingle", F.explode("prefix"))
    return _build_tile_pair_assignments(
        skew_join(postings, _count_postings_per_tile(postings), "shingle").filter(
            _has_candidate_match()
        )
    )


def assign_cross_cluster_tile_pairs(nodes: DataFrame) -> DataFrame:
    """Like :func:`assign_all_tile_pairs`, but prune pairs within a large cluster (``crowd``) before pairing tiles."""
    postings = nodes.withColumn("shingle", F.explode("prefix"))
    posting_counts = _count_postings_per_tile(
        postings, F.col("crowd").alias("other_crowd")
    )
    shingle_clusters = posting_counts.select(
        "shingle", F.col("other_crowd").alias("crowd")
    ).distinct()
    needs_comparison = (F.col("crowd") != F.col("other_crowd")) | (
        F.col("crowd") == _NO_CLUSTER
    )
    candidate_tiles = skew_join(posting_counts, shingle_clusters, "shingle").filter(
        needs_comparison
    )
    return _build_tile_pair_assignments(
        skew_join(postings, candidate_tiles, ["shingle", "crowd"]).filter(
            _has_candidate_match()
        )
    )


def assign_chained_tile_pairs(nodes: DataFrame) -> DataFrame:
    """Assign each node to at most three tile pairs, usually enough to connect near-duplicates in oversized families.

    Tiles with a prefix that ends in the same shingle form a chain. Each is paired with itself and its two neighbours.
    """
    postings = nodes.withColumn("shingle", F.element_at("prefix", -1))
    postings = skew_join(
        postings,
        postings.filter("is_crowded").select("shingle").distinct(),
        "shingle",
        "left_semi",
    )
    chains = postings.select(
        "shingle", "tile", F.shiftright("tile", 64 - _SLICE_BITS).alias(SLICE_COLUMN)
    ).distinct()
    chains = add_window_columns(
        chains,
        ["shingle"],
        ["tile"],
        previous={"before": "tile"},
        following={"after": "tile"},
    )
    other_tiles = F.explode(F.array_compact(F.array("before", "tile", "after")))
    return _build_tile_pair_assignments(
        postings.join(chains, ["shingle", "tile"]).withColumn("other", other_tiles)
    )


def _find_oversized_groups(
    nodes: DataFrame, group_col: str, slots_per_tile: int
) -> DataFrame:
    """Return the values of ``group_col`` whose nodes need more than one tile, with the tile count in ``tiles``."""
    slots = F.sum(1 + F.floor(F.col("size") / _SHINGLES_PER_TILE_SLOT))
    return (
        nodes.groupBy(group_col)
        .agg(F.ceil(slots / slots_per_tile).alias("tiles"))
        .filter(F.col("tiles") > 1)
    )


def _count_postings_per_tile(postings: DataFrame, *extra_keys: Column) -> DataFrame:
    return postings.groupBy("shingle", F.col("tile").alias("other"), *extra_keys).agg(
        F.count("*").alias("holders")
    )


def _has_candidate_match() -> Column:
    return (F.col("other") != F.col("tile")) | (F.col("holders") > 1)


def _build_tile_pair_assignments(candidates: DataFrame) -> DataFrame:
    low = F.least("tile", "other").alias("low")
    high = F.greatest("tile", "other").alias("high")
    is_high = (F.col("tile") > F.col("other")).alias("is_high")
    return candidates.select(low, high, is_high, "node", "size", "copies").distinct()
