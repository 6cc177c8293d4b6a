"""Analyses of how orders are reassigned between carriers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanemark.functions.dates import seconds_between
from lanemark.functions.money import ratio
from lanemark.operators.joins import skew_join
from lanemark.operators.ranking import compute_exact_percentiles
from lanemark.operators.sequences import add_window_columns
from lanemark.plans.scope import get_latest_ship_dates
from lanemark.plans.timeline import is_flag_set
from lanemark.sources.scratch import materialize

_SECONDS_PER_HOUR = 3600
_NOTICE_PERCENTILES = {"p10_hours": 0.1, "median_hours": 0.5, "p90_hours": 0.9}


def compute_carrier_switch_matrix(timeline: DataFrame) -> DataFrame:
    """Compute switch counts and the mean time to switch per carrier pair, skipping windows with a blank carrier."""
    window_keys = (["order_id"], ["start_timestamp"])
    assignments = timeline.filter(~is_flag_set("is_blank_carrier")).withColumnRenamed(
        "carrier_id", "to_carrier_id"
    )
    carrier_changes = add_window_columns(
        assignments, *window_keys, previous={"from_carrier_id": "to_carrier_id"}
    ).filter(~F.col("to_carrier_id").eqNullSafe(F.col("from_carrier_id")))
    held_seconds = seconds_between(F.col("held_since"), F.col("start_timestamp"))
    return (
        add_window_columns(
            carrier_changes, *window_keys, previous={"held_since": "start_timestamp"}
        )
        .filter(F.isnotnull("held_since"))
        .groupBy("from_carrier_id", "to_carrier_id")
        .agg(
            F.count("*").alias("switches"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("is_internal_fleet").alias("into_fleet"),
            ratio(F.sum(held_seconds), F.count("*")).alias("mean_held_seconds"),
        )
    )


def compute_daily_carrier_holdings(
    timeline: DataFrame, fleet_orders: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """For each midnight, how many orders that had not shipped yet lay with the fleet, an outside carrier or nobody.

    A window adds one order on its first midnight and takes it away after its last. Only the running sums of these
    steps, at most one per carrier and day, are spread over the days; windows themselves never are.
    """

    def ceil_to_date(timestamp_col: str) -> Column:
        return F.date_add(
            (F.col(timestamp_col) - F.expr("INTERVAL 1 SECOND")).cast("date"), 1
        )

    carrier_category = (
        F.when(is_flag_set("is_blank_carrier"), "BLANK")
        .when(is_flag_set("is_internal_fleet"), "FLEET")
        .when(is_flag_set("is_valid_external_carrier"), "EXTERNAL")
        .otherwise("UNPROVEN")
    )
    date_ranges = skew_join(
        timeline, get_latest_ship_dates(fleet_orders), "order_id"
    ).select(
        carrier_category.alias("holder"),
        F.nullif("carrier_id", F.lit("")).alias("carrier_id"),
        F.greatest(ceil_to_date("start_timestamp"), F.lit(first_day)).alias("since"),
        F.least(
            ceil_to_date("end_timestamp"),
            F.date_add(F.least("ship_date", F.lit(last_day)), 1),
        ).alias("until"),
    )
    deltas = (
        date_ranges.filter(F.col("since") < F.col("until"))
        .selectExpr(
            "holder", "carrier_id", "stack(2, since, 1, until, -1) AS (day, step)"
        )
        .groupBy("holder", "carrier_id", "day")
        .agg(F.sum("step").alias("step"))
    )
    window_spec = Window.partitionBy("holder", "carrier_id").orderBy("day")
    return (
        deltas.withColumns(
            {
                "held": F.sum("step").over(window_spec),
                "next_day": F.lead("day").over(window_spec),
            }
        )
        .filter(F.col("held") > 0)
        .withColumn(
            "snapshot_date", F.explode(F.sequence("day", F.date_sub("next_day", 1)))
        )
        .groupBy("snapshot_date", "holder")
        .agg(F.sum("held").alias("orders"), F.count("carrier_id").alias("carriers"))
    )


def compute_takeover_notice(
    takeovers: DataFrame, fleet_orders: DataFrame, short_notice_hours: int = 24
) -> DataFrame:
    """Summarise the hours between a fleet takeover and the start of the ship date for each external carrier."""
    notice_seconds = seconds_between(
        F.col("takeover_timestamp"), F.col("ship_date").cast("timestamp_ntz")
    )
    notice_periods = materialize(
        takeovers.join(get_latest_ship_dates(fleet_orders), "order_id").select(
            "earlier_carrier_id", notice_seconds.alias("seconds")
        )
    )
    counts = notice_periods.groupBy("earlier_carrier_id").agg(
        F.count("*").alias("takeovers"),
        F.count_if(F.col("seconds") < short_notice_hours * _SECONDS_PER_HOUR).alias(
            "short_notice_takeovers"
        ),
    )
    percentiles = compute_exact_percentiles(
        notice_periods, ["earlier_carrier_id"], "seconds", _NOTICE_PERCENTILES
    )
    return counts.join(percentiles, "earlier_carrier_id").select(
        *counts.columns,
        *(
            (F.col(name).cast("double") / _SECONDS_PER_HOUR).alias(name)
            for name in _NOTICE_PERCENTILES
        ),
    )
