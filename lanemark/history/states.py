"""Reconstruct order state at a point in time or within a carrier window."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanemark.functions.dates import epoch_seconds, timestamp_literal
from lanemark.functions.money import parse_amount
from lanemark.operators.sequences import SLICE_COLUMN, add_window_columns, week_slice
from lanemark.params import Params
from lanemark.plans.changes import get_eur_conversion_factor


def get_order_state_as_of(
    events: DataFrame, as_of: date | datetime, params: Params
) -> DataFrame:
    """Return each order's carrier, truck and price at ``as_of``, based on the event time of its changes."""

    def get_latest_change(field_name: str) -> Column:
        change = F.struct(
            "change_timestamp", "change_number", "new_value", "old_currency"
        )
        return F.max(F.when(F.col("field_name") == field_name, change))

    price_change = get_latest_change("NET_AMOUNT")
    return (
        events.filter(F.col("change_timestamp") <= timestamp_literal(as_of))
        .groupBy("order_id")
        .agg(
            get_latest_change("CARRIER_ID")["new_value"].alias("carrier_id"),
            get_latest_change("RESOURCE_ID")["new_value"].alias("resource_id"),
            (
                parse_amount(price_change["new_value"])
                * get_eur_conversion_factor(price_change["old_currency"], params)
            ).alias("amount_eur"),
            F.count("*").alias("change_count"),
            F.max("change_timestamp").alias("last_change"),
        )
    )


def aggregate_amounts_per_carrier_window(
    carrier_windows: DataFrame, amount_changes: DataFrame
) -> DataFrame:
    """Compute the opening, highest and closing price of each carrier window, using only positive amounts.

    Window starts and price changes are unioned into one sequence per order, with at most two rows per second, and the
    latest start and price are forward-filled. This avoids a range join, which would pair every window of an order
    with every one of its prices.
    """
    window_starts = carrier_windows.select(
        "order_id",
        F.col("start_timestamp").alias("at"),
        "start_timestamp",
        "carrier_id",
    )
    prices = (
        amount_changes.filter(F.col("amount_eur") > 0)
        .groupBy("order_id", F.col("change_timestamp").alias("at"))
        .agg(
            F.count("*").alias("changes"),
            F.max("amount_eur").alias("highest"),
            F.max_by("amount_eur", F.struct("change_number", "amount_eur")).alias(
                "price"
            ),
        )
    )
    is_window_start = F.isnotnull("start_timestamp")
    forward_filled = add_window_columns(
        window_starts.unionByName(prices, allowMissingColumns=True).withColumn(
            SLICE_COLUMN, week_slice(epoch_seconds(F.col("at")))
        ),
        ["order_id"],
        ["at", F.asc_nulls_last("start_timestamp")],
        latest={"window_start": "start_timestamp", "price_in_force": "price"},
    )
    return (
        forward_filled.filter(F.isnotnull("window_start"))
        .groupBy("order_id", "window_start")
        .agg(
            F.max("carrier_id").alias("carrier_id"),
            F.zeroifnull(F.sum("changes")).alias("amount_changes"),
            F.max(F.when(is_window_start, F.col("price_in_force"))).alias(
                "opening_amount"
            ),
            F.max("highest").alias("highest_amount"),
            F.max_by("price_in_force", F.struct("at", ~is_window_start)).alias(
                "closing_amount"
            ),
        )
        .withColumnRenamed("window_start", "start_timestamp")
    )
