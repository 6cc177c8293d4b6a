"""Build the carrier assignment timeline of each fleet order and detect fleet takeovers from external carriers.

A standing order can account for a large share of all changes. To avoid skew, no step processes an order's full history
at once: changes are aggregated to one event per order and second, then partitioned by order and week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanemark.functions.dates import epoch_seconds
from lanemark.functions.predicates import like_any
from lanemark.operators.sequences import (
    SLICE_COLUMN,
    find_first_after_last,
    add_window_columns,
    week_slice,
)
from lanemark.params import Params
from lanemark.plans.changes import is_carrier_change, is_fleet_resource_change

PERIOD_COLUMNS = ("order_id", "start_timestamp", "end_timestamp")
FLAG_COLUMNS = (
    "is_blank_carrier",
    "is_internal_fleet_by_pattern",
    "is_internal_fleet_by_resource",
    "is_internal_fleet",
    "is_valid_external_carrier",
)


def aggregate_carrier_events(events: DataFrame, params: Params) -> DataFrame:
    """Return the last carrier change, if any, and a fleet truck assignment flag per order and second."""
    change = F.struct("change_number", "new_value", "old_value", "change_timestamp")
    has_carrier_change = is_carrier_change()
    return merge_carrier_events(
        events.filter(has_carrier_change | is_fleet_resource_change(params)).select(
            "order_id",
            F.col("change_timestamp").alias("start_timestamp"),
            F.when(has_carrier_change, change).alias("carrier_change"),
            (~has_carrier_change).alias("has_fleet_resource"),
        )
    )


def merge_carrier_events(events: DataFrame) -> DataFrame:
    """Merge partially aggregated events into one row per order and second."""
    return events.groupBy("order_id", "start_timestamp").agg(
        F.max("carrier_change").alias("carrier_change"),
        F.bool_or("has_fleet_resource").alias("has_fleet_resource"),
    )


def find_carrier_boundaries(events: DataFrame, params: Params) -> DataFrame:
    """Return the events that start a period: carrier changes, and fleet truck assignments not near a carrier change.

    Events near a week boundary are replicated to the adjacent week, so both proximity checks stay within a partition.
    """
    event_time = F.col("second")
    overlap_seconds = max(params.same_step_seconds, params.resource_proof_seconds)
    week_window = Window.partitionBy("order_id", SLICE_COLUMN).orderBy(event_time)
    has_carrier_change = F.isnotnull("carrier_change")

    def any_within(seconds: int, condition: Column) -> Column:
        return F.bool_or(condition).over(week_window.rangeBetween(-seconds, seconds))

    return (
        events.withColumn("second", epoch_seconds(F.col("start_timestamp")))
        .withColumn(
            SLICE_COLUMN,
            F.explode(
                F.sequence(
                    week_slice(event_time - overlap_seconds),
                    week_slice(event_time + overlap_seconds),
                )
            ),
        )
        .withColumns(
            {
                "is_near_carrier_change": any_within(
                    params.same_step_seconds, has_carrier_change
                ),
                "has_resource_proof": any_within(
                    params.resource_proof_seconds, F.col("has_fleet_resource")
                ),
            }
        )
        .filter(
            (F.col(SLICE_COLUMN) == week_slice(event_time))
            & (has_carrier_change | ~F.col("is_near_carrier_change"))
        )
        .select(
            "order_id",
            SLICE_COLUMN,
            "start_timestamp",
            "carrier_change",
            "has_resource_proof",
        )
    )


def build_carrier_windows(boundaries: DataFrame) -> DataFrame:
    """Build the period from each boundary to the next, forward-filling the carrier change in effect at its start."""
    windows = add_window_columns(
        boundaries,
        ["order_id"],
        ["start_timestamp"],
        following={"end_timestamp": "start_timestamp"},
        latest={"in_force": "carrier_change"},
    )
    return windows.select(
        *PERIOD_COLUMNS,
        F.col("in_force.change_timestamp").alias("carrier_change_timestamp"),
        F.col("in_force.old_value").alias("old_value"),
        F.col("in_force.new_value").alias("carrier_id"),
        "has_resource_proof",
        SLICE_COLUMN,
    )


def build_carrier_timeline(windows: DataFrame, params: Params) -> DataFrame:
    """Flag each window (1 or 0) as blank, fleet or external. A shared carrier without a fleet truck sets no flag."""
    carrier = F.coalesce("carrier_id", F.lit(""))
    is_blank = carrier == ""
    is_shared = carrier.isin(*params.shared_carriers)
    is_fleet_by_pattern = carrier.isin(*params.dedicated_carriers) | like_any(
        carrier, params.fleet_carrier_patterns
    )
    is_fleet_by_resource = is_shared & F.col("has_resource_proof")
    flags = {
        "is_blank_carrier": is_blank,
        "is_internal_fleet_by_pattern": is_fleet_by_pattern,
        "is_internal_fleet_by_resource": is_fleet_by_resource,
        "is_internal_fleet": is_fleet_by_pattern | is_fleet_by_resource,
        "is_valid_external_carrier": ~(is_blank | is_fleet_by_pattern | is_shared),
    }
    return windows.withColumns({name: flag.cast("int") for name, flag in flags.items()})


def is_flag_set(flag: str) -> Column:
    return F.col(flag) == 1


def custody(timeline: DataFrame) -> DataFrame:
    """Summarize each order's timeline as three window structs, each null if no window matches.

    ``external`` is the last external window, ``takeover`` the first fleet window after it, and ``final`` the last
    window with a non-blank carrier.
    """
    window_struct = F.struct(
        "start_timestamp",
        "end_timestamp",
        "carrier_id",
        "is_internal_fleet",
        "is_valid_external_carrier",
    )
    candidates = timeline.select(
        "order_id",
        SLICE_COLUMN,
        F.when(is_flag_set("is_valid_external_carrier"), window_struct).alias(
            "external"
        ),
        F.when(is_flag_set("is_internal_fleet"), window_struct).alias("takeover"),
        F.when(~is_flag_set("is_blank_carrier"), window_struct).alias("final"),
    )
    return find_first_after_last(
        candidates, ["order_id"], last="external", first="takeover", also_last=["final"]
    )


def fleet_takeovers(order_custody: DataFrame) -> DataFrame:
    """Return the orders that were previously assigned to an external carrier and whose final carrier is the fleet."""
    return order_custody.filter(
        is_flag_set("final.is_internal_fleet") & F.isnotnull("external")
    ).select(
        "order_id",
        F.col("external.carrier_id").alias("earlier_carrier_id"),
        F.col("external.start_timestamp").alias("external_start"),
        F.col("external.end_timestamp").alias("external_end"),
        F.col("takeover.start_timestamp").alias("takeover_timestamp"),
        F.col("final.carrier_id").alias("final_carrier_id"),
    )
