"""Backtesting of benchmark rates on held-out orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.functions.money import ratio
from lanemark.operators.joins import skew_join
from lanemark.plans.rates import CELL_KEYS, aggregate_bills_per_order
from lanemark.sources.scratch import materialize


def compute_leave_one_out_errors(bills: DataFrame) -> DataFrame:
    """Compute leave-one-out errors for outside orders, grouped by rate class and peer count bucket.

    Each order is predicted by the mean of its peers, the other orders in its benchmark cell. That mean is derived by
    subtracting the order from the cell totals, which avoids a self-join.
    """
    group_keys = (*CELL_KEYS, "rate_class")
    order_totals = materialize(
        aggregate_bills_per_order(
            bills.dropna(subset=CELL_KEYS).filter(F.col("charge_count") > 0), CELL_KEYS
        )
    )
    cell_totals = order_totals.groupBy(*group_keys).agg(
        F.sum("billed_eur").alias("cell_eur"),
        F.sum("charge_count").alias("cell_charges"),
        (F.count("*") - 1).alias("peers"),
    )
    actual = F.col("billed_eur")
    peers = F.col("peers")
    error = F.abs(
        ratio(F.col("cell_eur") - actual, F.col("cell_charges") - F.col("charge_count"))
        - actual
    )
    peer_band = (
        F.when(peers == 1, "1")
        .when(peers < 5, "2-4")
        .when(peers < 20, "5-19")
        .otherwise("20+")
    )
    return (
        skew_join(
            order_totals.filter(actual > 0), cell_totals.filter(peers > 0), group_keys
        )
        .groupBy("rate_class", peer_band.alias("peer_band"))
        .agg(
            F.count("*").alias("cases"),
            F.avg(error).alias("mean_absolute_error"),
            F.avg(error / actual).alias("mean_relative_error"),
        )
    )
