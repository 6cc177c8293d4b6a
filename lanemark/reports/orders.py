"""Order-level reports for review: large deviations, loss concentration and audit samples."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.functions.money import ratio
from lanemark.operators.ranking import get_top_n_per_key
from lanemark.operators.sequences import add_window_columns, assign_range_slices
from lanemark.reports import measures as m
from lanemark.sources.scratch import materialize


def deviation_orders(balances: DataFrame, threshold: Decimal) -> DataFrame:
    """Return orders whose absolute balance is at least ``threshold``, labeled as a saving or a loss."""
    balance = F.col("cost_balance")
    return balances.filter(F.abs(balance) >= threshold).select(
        "order_key",
        "order_id",
        "route_key",
        "cost_balance_source_key",
        "df_cost_corrected",
        "alternative_cost",
        balance,
        F.when(balance > 0, "SAVING").otherwise("LOSS").alias("direction"),
        ratio(balance, F.abs("alternative_cost")).alias("deviation_ratio"),
    )


def loss_concentration(balances: DataFrame) -> DataFrame:
    """Rank loss-making orders by descending loss and assign ABC classes: A covers 80% of the loss, A and B 95%."""
    losses = balances.filter(m.is_loss()).select(
        "order_key", F.col("cost_overrun").alias("loss")
    )
    order_by = [F.desc("loss"), F.col("order_key")]
    ranked = add_window_columns(
        assign_range_slices(losses, [], order_by),
        [],
        order_by,
        running={"loss_rank": F.lit(1), "cumulative_loss": "loss"},
        total={"total_loss": "loss"},
    )
    prior_loss_x100 = (F.col("cumulative_loss") - F.col("loss")) * 100
    total = F.col("total_loss")
    loss_class = (
        F.when(prior_loss_x100 < total * 80, "A")
        .when(prior_loss_x100 < total * 95, "B")
        .otherwise("C")
    )
    return ranked.select(
        "order_key",
        "loss",
        "loss_rank",
        "cumulative_loss",
        ratio(F.col("cumulative_loss"), total).alias("cumulative_share"),
        loss_class.alias("loss_class"),
    )


def audit_sample(
    balances: DataFrame, sample_size: int = 25, seed: int = 1
) -> DataFrame:
    """Return a reproducible stratified random sample of up to ``sample_size`` orders per rule and ship year.

    Each order is hashed using only its key and the seed, and the lowest hashes in each stratum are selected.
    """
    stratum = F.struct("cost_balance_source_key", m.ship_year())
    orders = materialize(
        balances.select(
            "order_key", "order_id", stratum.alias("stratum"), "cost_balance"
        )
    )
    sample_hash = F.xxhash64(F.lit(seed).cast("bigint"), "order_key")
    stratum_sizes = orders.groupBy("stratum").agg(
        F.count("*").alias("stratum_orders"),
        (F.count("*") / F.least(F.count("*"), F.lit(sample_size))).alias(
            "sample_weight"
        ),
    )
    return (
        get_top_n_per_key(orders, ["stratum"], [sample_hash, "order_key"], sample_size)
        .join(stratum_sizes, "stratum")
        .select(
            "order_key",
            "order_id",
            "stratum.*",
            "cost_balance",
            "stratum_orders",
            "sample_weight",
        )
    )
