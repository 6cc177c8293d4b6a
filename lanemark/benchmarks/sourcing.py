"""Freight procurement analyses: spot premiums, contract rate compliance and candidate routes for the fleet."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.functions.money import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    mean_in_cents,
    ratio,
    to_cents,
)
from lanemark.operators.joins import skew_join
from lanemark.plans.charges import ORDER_NUMBER_COLUMN
from lanemark.plans.contracts import contracts_in_force, get_latest_contract
from lanemark.plans.scope import with_route
from lanemark.sources.scratch import materialize


def compute_spot_premium(route_month_benchmarks: DataFrame) -> DataFrame:
    """Compute the extra cost of each route's spot orders over the average contract rate for the same months."""
    contract_rate = F.col("avg_non_spot_rate_cost")
    spot_orders = F.col("sample_orders_spot")
    premium = F.col("avg_spot_rate_cost") - contract_rate
    return (
        route_month_benchmarks.filter(
            (F.col("avg_spot_rate_cost") > 0) & (contract_rate > 0)
        )
        .groupBy("route_key")
        .agg(
            F.count("*").alias("months"),
            F.count_if(premium < 0).alias("months_spot_cheaper"),
            F.sum(spot_orders).alias("spot_orders"),
            F.sum(spot_orders * premium).alias("extra_cost"),
            ratio(
                F.sum(spot_orders * premium), F.sum(spot_orders * contract_rate)
            ).alias("premium_ratio"),
            F.min_by("year_month", F.struct(-premium, "year_month")).alias(
                "peak_month"
            ),
        )
    )


def find_fleet_route_candidates(
    routed_fleet_orders: DataFrame,
    shipments: DataFrame,
    order_bills: DataFrame,
    dim_route: DataFrame,
) -> DataFrame:
    """Find routes and years where outside carriers cost more per order than the fleet, and estimate insourcing savings."""
    route_year_keys = ["route_key", "ship_year"]
    routed_shipments = with_route(shipments, dim_route, "inner").withColumn(
        "ship_year", F.year("ship_date")
    )
    outside_totals = (
        skew_join(
            routed_shipments,
            order_bills.filter(F.col("charge_count") > 0),
            ORDER_NUMBER_COLUMN,
        )
        .groupBy(*route_year_keys)
        .agg(
            F.sum("billed_eur").alias("outside_cost"),
            F.count_distinct(ORDER_NUMBER_COLUMN).alias("outside_orders"),
        )
    )
    fleet_totals = (
        routed_fleet_orders.filter(F.col("df_cost_corrected") > 0)
        .groupBy("route_key", F.year("ship_date").alias("ship_year"))
        .agg(
            F.sum("df_cost_corrected").alias("fleet_cost"),
            F.count("*").alias("fleet_orders"),
        )
    )
    saving_per_order = F.col("outside_cost_per_order") - F.col("fleet_cost_per_order")
    return (
        outside_totals.join(fleet_totals, route_year_keys)
        .select(
            *route_year_keys,
            "outside_orders",
            "fleet_orders",
            mean_in_cents(F.col("outside_cost"), F.col("outside_orders")).alias(
                "outside_cost_per_order"
            ),
            mean_in_cents(F.col("fleet_cost"), F.col("fleet_orders")).alias(
                "fleet_cost_per_order"
            ),
        )
        .filter(saving_per_order > 0)
        .withColumn("potential_saving", saving_per_order * F.col("outside_orders"))
    )


def check_contract_rate_compliance(
    routed_shipments: DataFrame,
    charges: DataFrame,
    contracts: DataFrame,
    carrier_master: DataFrame,
    tolerance: Decimal = Decimal("0.02"),
) -> DataFrame:
    """Compare the amount billed per contract order and carrier with that carrier's rate for the route and ship date."""
    amounts = charges.dropna(subset=["carrier_id", "target_amount_eur"]).groupBy(
        ORDER_NUMBER_COLUMN, "carrier_id"
    )
    amounts = amounts.agg(F.sum("target_amount_eur").alias("amount"))
    billed = materialize(
        skew_join(
            routed_shipments.filter(F.col("rate_class") == "NON_SPOT"),
            amounts,
            ORDER_NUMBER_COLUMN,
        )
        .groupBy(ORDER_NUMBER_COLUMN, "route_key", "ship_date", "carrier_id")
        .agg(to_cents(F.sum("amount"), TOTAL_TYPE).alias("billed_eur"))
    )
    carrier_route_keys = ("route_key", "carrier_id")
    carrier_contracts = skew_join(
        contracts, carrier_master.select("carrier_key", "carrier_id"), "carrier_key"
    )
    effective_contracts = (
        contracts_in_force(billed, carrier_contracts, carrier_route_keys)
        .groupBy(*carrier_route_keys, "ship_date")
        .agg(get_latest_contract().alias("contract"))
    )
    rate = F.col("contract.rate_eur")
    difference = F.col("billed_eur") - rate
    # Cast first: comparing against a 38-digit decimal would round the allowed difference to cents.
    is_within_tolerance = F.abs(difference).cast(AMOUNT_TYPE) <= rate * tolerance
    direction = F.when(difference > 0, "OVER").otherwise("UNDER")
    status = (
        F.when(rate.isNull(), "NO_CONTRACT")
        .when(is_within_tolerance, "WITHIN")
        .otherwise(direction)
    )
    return skew_join(
        billed, effective_contracts, (*carrier_route_keys, "ship_date"), "left"
    ).select(
        *billed.columns,
        "contract.contract_key",
        rate.alias("contract_rate"),
        difference.alias("difference"),
        status.alias("status"),
    )
