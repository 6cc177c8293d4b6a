"""The fact table: every fleet order with its fleet cost and five alternative costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.functions.money import to_cents
from lanemark.operators.joins import skew_join
from lanemark.plans.contracts import ROUTE_DAY_KEYS
from lanemark.plans.rates import CELL_KEYS, ROUNDED_RATE_COLUMNS

AVERAGE_RATE_COLUMNS = ("avg_spot_rate_cost", "avg_non_spot_rate_cost")


def build_cell_lookup(benchmark_rates: DataFrame) -> DataFrame:
    """Build a lookup of rounded average rates per cell, dropping cells with a null join key as they never match."""
    averages = (
        F.col(rounded).alias(name)
        for rounded, name in zip(
            ROUNDED_RATE_COLUMNS, AVERAGE_RATE_COLUMNS, strict=True
        )
    )
    return benchmark_rates.dropna(subset=CELL_KEYS).select(*CELL_KEYS, *averages)


def build_route_month_lookup(route_month_benchmarks: DataFrame) -> DataFrame:
    """Build a lookup of average rates per route and month, a coarser grain than :func:`build_cell_lookup`."""
    return route_month_benchmarks.select(
        "route_key", F.col("year_month").alias("ship_month"), *AVERAGE_RATE_COLUMNS
    )


def fleet_order_fact(
    routed_fleet_orders: DataFrame,
    earlier_costs: DataFrame,
    lowest_bids: DataFrame,
    benchmark_lookup: DataFrame,
    rank_1_rates: DataFrame,
) -> DataFrame:
    """Join fleet orders to their alternative costs, at cent precision.

    The benchmark join keys are all columns of ``benchmark_lookup`` except the average rates.
    """
    benchmark_keys = [
        name for name in benchmark_lookup.columns if name not in AVERAGE_RATE_COLUMNS
    ]
    fact = skew_join(routed_fleet_orders, rank_1_rates, ROUTE_DAY_KEYS, "left")
    fact = fact.join(lowest_bids, "order_key", "left")
    fact = skew_join(fact, benchmark_lookup, benchmark_keys, "left")
    return skew_join(fact, earlier_costs, "order_id", "left").select(
        "order_key",
        "order_id",
        "route_key",
        "ship_date",
        "market_org",
        "tender_type",
        "service_request",
        "total_distance_km",
        "df_cost_corrected",
        to_cents(F.col("earlier_assigned_cost")).alias("earlier_assigned_cost"),
        "earlier_assigned_carrier_id",
        "lowest_spot_bid",
        *AVERAGE_RATE_COLUMNS,
        "rank_1_carrier_cost",
    )
