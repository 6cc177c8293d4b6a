"""Order edit activity metrics, computed from fixed-size sketches and aggregates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanemark.functions.dates import epoch_seconds, month_of, seconds_between
from lanemark.params import Params
from lanemark.plans.changes import get_order_change_headers


def build_daily_activity_sketches(
    change_log: DataFrame, lg_entries: int = 14
) -> DataFrame:
    """Compute the change log row count and a theta sketch of the order keys for each day.

    The sketch keeps the ``2 ** lg_entries`` smallest hashes, for a standard error of 0.8 percent by default. Unlike
    with HyperLogLog, a union of theta sketches does not depend on row order, and small counts are exact.
    """
    return (
        change_log.filter(F.isnotnull("change_date"))
        .groupBy("change_date")
        .agg(
            F.count("*").alias("log_rows"),
            F.theta_sketch_agg("parent_key", lg_entries).alias("order_sketch"),
        )
    )


def rollup_activity_by_period(
    daily_sketches: DataFrame, lg_entries: int = 14
) -> DataFrame:
    """Roll up log row counts and approximate distinct order counts by month, by year and overall."""
    day = F.col("change_date")
    periods = F.create_map(
        *(F.lit("MONTH"), month_of(day)),
        *(F.lit("YEAR"), F.date_format(day, "yyyy")),
        *(F.lit("ALL"), F.lit("ALL")),
    )
    return (
        daily_sketches.select("*", F.explode(periods).alias("period_type", "period"))
        .groupBy("period_type", "period")
        .agg(
            F.sum("log_rows").alias("log_rows"),
            F.theta_sketch_estimate(
                F.theta_union_agg("order_sketch", lg_entries)
            ).alias("active_orders"),
        )
    )


def find_heavy_hitter_orders(change_log: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every order with at least ``share`` of a month's log rows, and none with less than ``share / 2``.

    Uses a single pass with one frequent-items sketch per month, which avoids shuffling by order key. With
    ``40 / share`` counters the error is guaranteed below ``share / 10``, so ``0.75 * share`` separates the two groups.
    """
    threshold = 0.75 * share
    top_k = F.call_function(
        "approx_top_k",
        F.col("parent_key"),
        F.lit(math.ceil(2 / share)),
        F.lit(math.ceil(40 / share)),
    )
    return (
        change_log.filter(F.isnotnull("change_date"))
        .groupBy(F.trunc("change_date", "month").alias("month"))
        .agg(F.count("*").alias("month_rows"), top_k.alias("top"))
        .select(
            "month", "month_rows", F.inline("top").alias("parent_key", "estimated_rows")
        )
        .filter(F.col("estimated_rows") >= F.col("month_rows") * threshold)
        .select(
            month_of("month").alias("log_month"),
            "parent_key",
            "month_rows",
            "estimated_rows",
        )
    )


def extract_order_edits(change_header: DataFrame) -> DataFrame:
    """Return deduplicated transport order edits with a valid timestamp, including edits to unknown orders."""
    edits = get_order_change_headers(change_header).filter(
        F.isnotnull("change_timestamp")
    )
    return edits.select(
        "object_id", "change_number", "change_timestamp"
    ).dropDuplicates()


def aggregate_edits_by_slot(edits: DataFrame, params: Params) -> DataFrame:
    """Aggregate edits per order into fixed time slots of ``burst_gap_seconds``, so no slot spans two bursts."""
    timestamp = F.col("change_timestamp")
    return edits.groupBy(
        "object_id",
        F.floor(epoch_seconds(timestamp) / params.burst_gap_seconds).alias("slot"),
    ).agg(
        F.min(timestamp).alias("burst_start"),
        F.max(timestamp).alias("burst_end"),
        F.count("*").alias("edits"),
    )


def edit_bursts(slots: DataFrame, params: Params) -> DataFrame:
    """Sessionise each order's slot aggregates into bursts of closely spaced edits.

    Partial aggregates for the same slot are merged first. Each window partition then has one row per slot, so its
    size is bounded by the time range rather than by the number of edits to the order.
    """
    merge_aggs = (
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("edits").alias("edits"),
    )
    order_window = Window.partitionBy("object_id").orderBy("slot")
    gap_seconds = seconds_between(
        F.lag("burst_end").over(order_window), F.col("burst_start")
    )
    return (
        slots.groupBy("object_id", "slot")
        .agg(*merge_aggs)
        .withColumn("follows_pause", gap_seconds >= params.burst_gap_seconds)
        .withColumn("burst", F.count_if("follows_pause").over(order_window))
        .groupBy("object_id", "burst")
        .agg(*merge_aggs)
        .filter(F.col("edits") >= params.burst_min_edits)
        .drop("burst")
    )
