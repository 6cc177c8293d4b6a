"""Query entry points for the steps of the cost model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanemark.params import Params
from lanemark.plans import (
    balance,
    changes,
    contracts,
    earlier_cost,
    rates,
    scope,
    tendering_type,
    timeline,
)
from lanemark.plans.model import FreightModel, Source


def eligible_orders(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the orders eligible for analysis, with all their columns."""
    return FreightModel.open(spark, source, params).orders


def fleet_orders(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the eligible orders executed by the in-house fleet."""
    return FreightModel.open(spark, source, params).fleet_orders


def non_fleet_orders(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the eligible orders known to have been executed by external carriers."""
    return scope.filter_by_execution(
        FreightModel.open(spark, source, params).orders, "OUTSIDE"
    )


def order_scope(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return each eligible order with its execution type, ship month and route."""
    orders = FreightModel.open(spark, source, params).routed_orders
    return orders.select(
        "order_key", "order_id", "execution", "ship_month", "route_key"
    )


def tendering_changes(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the tendering entries in each order's change log, ranked latest first."""
    model = FreightModel.open(spark, source, params)
    return tendering_type.tendering_changes(
        model.orders, model.sources["transport_order_change_log"]
    )


def latest_tendering_type(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return each order's latest tendering entry with its spot and non-spot flags."""
    return FreightModel.open(spark, source, params).tendering_types


def latest_spot_orders(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the order numbers last tendered on the spot market."""
    return (
        latest_tendering_type(spark, source, params)
        .filter("is_spot")
        .select("order_id")
    )


def latest_non_spot_orders(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the order numbers last tendered under a contract."""
    return (
        latest_tendering_type(spark, source, params)
        .filter("is_non_spot")
        .select("order_id")
    )


def base_freight_charges(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the distinct full-truckload charges for external carrier shipments, in EUR."""
    return FreightModel.open(spark, source, params).base_charges


def spot_rates(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the average spot rate and sample size per lane, month and stop count."""
    return rates.compute_class_rates(
        FreightModel.open(spark, source, params).bills, "SPOT"
    )


def non_spot_rates(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the average contract rate and sample size per lane, month and stop count."""
    return rates.compute_class_rates(
        FreightModel.open(spark, source, params).bills, "NON_SPOT"
    )


def benchmark_cell_orders(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the order-level contributions to each benchmark average."""
    return rates.aggregate_bills_per_order(
        FreightModel.open(spark, source, params).bills, rates.CELL_KEYS
    )


def awarded_tender_events(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return each fleet order's awarded tender rounds with the winning carrier."""
    return FreightModel.open(spark, source, params).awards


def last_external_tender(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the last tender round awarded to an external carrier for each fleet order."""
    return FreightModel.open(spark, source, params).award_sequences.select(
        "order_id", "last_external_sequence"
    )


def first_fleet_after_external(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the first tender round awarded to the fleet after the last external award."""
    sequences = FreightModel.open(spark, source, params).award_sequences
    return sequences.filter(F.isnotnull("first_internal_fleet_sequence"))


def direct_fleet_orders(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the order numbers offered directly to a fleet desk."""
    return FreightModel.open(spark, source, params).direct_orders


def tender_handovers(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return orders awarded to the fleet after an external carrier, flagged if that carrier's price is stale."""
    return FreightModel.open(spark, source, params).handovers


def excluded_orders(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the order numbers whose external award is too old to use as an earlier assigned cost."""
    return FreightModel.open(spark, source, params).excluded_orders


def unreadable_changes(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the fleet order changes rejected because their date or time cannot be parsed."""
    return FreightModel.open(spark, source, params).unreadable_changes


def carrier_id_changes(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the carrier change events for fleet orders."""
    return FreightModel.open(spark, source, params).events.filter(
        changes.is_carrier_change()
    )


def resource_fleet_changes(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the events that assign a fleet truck to an order."""
    model = FreightModel.open(spark, source, params)
    return model.events.filter(changes.is_fleet_resource_change(model.params))


def net_amount_changes(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the old and new price of every amount change, in EUR."""
    return FreightModel.open(spark, source, params).amount_changes


def carrier_change_boundaries(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the start timestamp of each period in an order's carrier history."""
    return FreightModel.open(spark, source, params).boundaries.select(
        "order_id", F.col("start_timestamp").alias("boundary_timestamp")
    )


def carrier_windows(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the periods of each fleet order's history with the assigned carrier."""
    windows = FreightModel.open(spark, source, params).timeline
    return windows.select(
        *timeline.PERIOD_COLUMNS, "carrier_change_timestamp", "old_value", "carrier_id"
    )


def carrier_timeline(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the periods of each fleet order's history, flagged as blank, fleet or external."""
    return FreightModel.open(spark, source, params).timeline.select(
        *timeline.PERIOD_COLUMNS, "carrier_id", *timeline.FLAG_COLUMNS
    )


def last_carrier_status(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the last period in which each order had a carrier assigned."""
    last_periods = FreightModel.open(spark, source, params).custody
    return last_periods.filter(F.isnotnull("final")).select("order_id", "final.*")


def earlier_external_carrier(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the last period in which each order was assigned to an external carrier."""
    last_periods = FreightModel.open(spark, source, params).custody
    return last_periods.filter(F.isnotnull("external")).select(
        "order_id",
        "external.start_timestamp",
        "external.end_timestamp",
        "external.carrier_id",
    )


def fleet_takeovers(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the orders last assigned to the fleet and previously assigned to an external carrier."""
    return FreightModel.open(spark, source, params).takeovers


def main_cost_match(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return each taken-over order's latest positive price set while the external carrier was assigned."""
    candidates = FreightModel.open(spark, source, params).cost_candidates
    return earlier_cost.select_candidate_cost(candidates, F.col("main")).select(
        *earlier_cost.COST_COLUMNS
    )


def fallback_cost_match(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return each taken-over order's price before its first amount change."""
    candidates = FreightModel.open(spark, source, params).cost_candidates
    return earlier_cost.select_candidate_cost(candidates, F.col("fallback")).select(
        *earlier_cost.COST_COLUMNS
    )


def lowest_spot_bid(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the lowest valid spot bid for each eligible order."""
    model = FreightModel.open(spark, source, params)
    return model.lowest_bids.join(model.orders, "order_key", "left_semi")


def rank_1_carrier_cost(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the rank 1 carrier's contract rate for each fleet order's route and ship date."""
    model = FreightModel.open(spark, source, params)
    return contracts.rank_1_carrier_cost(model.routed_fleet_orders, model.rank_1_rates)


def alternative_cost(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return each fleet order's five candidate alternative costs and the one selected by the rules."""
    cost_columns = (rule.cost_column for rule in balance.RULES)
    balances = FreightModel.open(spark, source, params).balances
    return balances.select(
        "order_key",
        "is_spot",
        *cost_columns,
        "cost_balance_source_key",
        "alternative_cost",
    )


def route_month_cost_balance(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the cost balance against the coarser route-month benchmarks, which match more orders."""
    model = (
        FreightModel.open(spark, source, params)
        .with_params(benchmark_grain="route_month")
        .deriving("fact")
    )
    return model.balances.select(*balance.BALANCE_COLUMNS)
