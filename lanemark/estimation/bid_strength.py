"""Carrier bid competitiveness, adjusted for the strength of competing bidders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanemark.operators.gram import compute_gram_matrix
from lanemark.operators.ratings import fit_bradley_terry
from lanemark.sources.scratch import materialize


def estimate_carrier_bid_strength(spot_bids: DataFrame) -> DataFrame:
    """Return ``contests``, ``wins`` and the estimated Bradley-Terry ``strength`` for each carrier.

    A contest is a pair of carriers with different best bids in the same tender step; the lower bid wins. Individual
    contests are never enumerated: per-carrier counts are derived from the carrier's rank in each step, and pairwise
    counts are the number of shared steps minus the number of ties. Bids are deduplicated to one per carrier and step.
    """
    step_window = Window.partitionBy("step_key")
    wins = F.rank().over(step_window.orderBy(F.desc("amount"))) - 1
    losses = F.rank().over(step_window.orderBy("amount")) - 1
    best_bids = materialize(
        spot_bids.filter(F.isnotnull("carrier_key"))
        .groupBy("step_key", F.col("carrier_key").alias("player"))
        .agg(F.min("bid_amount").alias("amount"))
        .withColumns({"wins": wins, "contests": wins + losses})
        .filter(F.col("contests") > 0)
    )
    carrier_totals = best_bids.groupBy("player").agg(
        F.sum("contests").alias("contests"), F.sum("wins").alias("wins")
    )

    def build_bidder_vectors(weight: int, *keys: str) -> DataFrame:
        bidder_groups = (
            best_bids.groupBy(*keys)
            .agg(F.collect_list("player").alias("ids"))
            .filter(F.size("ids") > 1)
        )
        return bidder_groups.select(
            "ids", F.array_repeat(F.lit(1), F.size("ids")), F.lit(weight)
        )

    vectors = (
        build_bidder_vectors(1, "step_key")
        .union(build_bidder_vectors(-1, "step_key", "amount"))
        .toDF("ids", "values", "weight")
    )
    pair_counts = (
        compute_gram_matrix(vectors)
        .toDF("player", "rival", "contests")
        .filter(F.col("player") != F.col("rival"))
    )
    return fit_bradley_terry(carrier_totals, pair_counts).withColumnRenamed(
        "player", "carrier_key"
    )
