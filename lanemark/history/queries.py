"""Query entry points for the order history analyses."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lanemark.history import activity, carriers, states
from lanemark.params import Params
from lanemark.plans.model import FreightModel, Source
from lanemark.sources.warehouse import Warehouse


def carrier_switch_matrix(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return switch counts and the mean time to switch per carrier pair for fleet orders."""
    return carriers.compute_carrier_switch_matrix(
        FreightModel.open(spark, source, params).timeline
    )


def daily_carrier_holdings(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Count unshipped fleet orders by day and carrier category, from the first covered year up to the as-of date."""
    model = FreightModel.open(spark, source, params)
    first_day = date(min(model.params.years), 1, 1)
    last_day = model.params.as_of_date - timedelta(days=1)
    return carriers.compute_daily_carrier_holdings(
        model.timeline, model.fleet_orders, first_day, last_day
    )


def takeover_notice(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Summarise the lead time from fleet takeover to ship date for each external carrier."""
    model = FreightModel.open(spark, source, params)
    return carriers.compute_takeover_notice(model.takeovers, model.fleet_orders)


def amounts_per_carrier_window(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Summarise the price changes within each carrier window of an order."""
    model = FreightModel.open(spark, source, params)
    return states.aggregate_amounts_per_carrier_window(
        model.timeline, model.amount_changes
    )


def order_state_as_of(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Return each fleet order's carrier, truck and price as of ``at`` (default: the start of the as-of year)."""
    model = FreightModel.open(spark, source, params)
    return states.get_order_state_as_of(
        model.events, at or model.params.year_start, model.params
    )


def approx_distinct_orders(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Publish daily change log sketches and use them to estimate the number of distinct orders edited per period."""
    daily_sketches = activity.build_daily_activity_sketches(
        FreightModel.open(spark, source).sources["transport_order_change_log"]
    )
    return activity.rollup_activity_by_period(
        Warehouse(spark, target_dir)["daily_log_activity"].replace(daily_sketches)
    )


def approx_busiest_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return each month's heavy-hitter orders in the change log, with approximate row counts."""
    return activity.find_heavy_hitter_orders(
        FreightModel.open(spark, source).sources["transport_order_change_log"]
    )


def change_bursts(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Detect edit bursts per order over the full history, which can indicate replanning or an integration loop."""
    model = FreightModel.open(spark, source, params)
    slots = activity.aggregate_edits_by_slot(
        activity.extract_order_edits(model.sources["change_header"]), model.params
    )
    return activity.edit_bursts(slots, model.params)
