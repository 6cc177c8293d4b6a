"""Executive reports: KPIs, regional performance, rule mix, and subtotals for every filter combination."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanemark.functions.money import ratio, total_or_zero
from lanemark.plans.balance import build_rule_dimension
from lanemark.plans.scope import with_route_attributes
from lanemark.reports import measures as m

FILTER_COLUMNS = ("operating_region", "ship_year", "is_spot", "service_request")


def kpi_overview(balances: DataFrame) -> DataFrame:
    """Return a single row of totals, including the share of fleet orders that have a comparison."""
    fleet_cost = F.col("df_cost_corrected")
    distance = F.col("total_distance_km")
    balance = F.col("cost_balance")
    has_cost_per_km = fleet_cost.isNotNull() & (distance > 0)
    return balances.agg(
        m.orders(),
        m.compared_orders(),
        F.count_if(balance > 0).alias("saving_orders"),
        m.loss_orders(),
        total_or_zero(fleet_cost).alias("total_fleet_cost"),
        total_or_zero(F.when(balance.isNotNull(), fleet_cost)).alias(
            "compared_fleet_cost"
        ),
        total_or_zero(F.when(balance.isNotNull(), F.col("alternative_cost"))).alias(
            "total_alternative_cost"
        ),
        total_or_zero(balance).alias("total_balance"),
        ratio(F.count(balance), F.count("*")).alias("compared_share"),
        ratio(F.col("total_balance"), F.col("total_alternative_cost")).alias(
            "balance_ratio"
        ),
        ratio(
            F.sum(F.when(has_cost_per_km, fleet_cost)),
            F.sum(F.when(has_cost_per_km, distance)),
        ).alias("fleet_cost_per_km"),
    )


def regional_performance(balances: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Aggregate the balance by operating region and ship year, and rank the regions within each year."""
    route_totals = balances.groupBy("route_key", m.ship_year()).agg(
        m.orders(), m.compared_orders(), m.loss_orders(), m.total_balance()
    )
    total = F.col("total_balance")
    year_window = Window.partitionBy("ship_year").orderBy(total.desc_nulls_last())
    return (
        with_route_attributes(route_totals, dim_route, "operating_region")
        .groupBy("operating_region", "ship_year")
        .agg(
            *m.sum_measures("orders", "compared_orders", "loss_orders"),
            F.count("route_key").alias("routes"),
            *m.sum_measures("total_balance"),
        )
        .withColumns(
            {
                "average_balance": ratio(total, F.col("compared_orders")),
                "region_rank": F.when(total.isNotNull(), F.rank().over(year_window)),
            }
        )
    )


def tender_mix(balances: DataFrame) -> DataFrame:
    """Compute each comparison rule's order share and the fallback rate, per year for spot and non-spot orders."""
    dim_rule = build_rule_dimension(balances.sparkSession).select(
        "cost_balance_source_key", "rule_priority", "is_fallback"
    )
    year_spot_window = Window.partitionBy("ship_year", "is_spot")
    order_count = F.col("orders")
    fallback_count = F.when(F.col("is_fallback"), order_count).otherwise(0)
    return (
        balances.groupBy(m.ship_year(), "is_spot", "cost_balance_source_key")
        .agg(m.orders(), m.total_balance())
        .join(dim_rule, "cost_balance_source_key")
        .select(
            "ship_year",
            "is_spot",
            *dim_rule.columns,
            order_count,
            "total_balance",
            ratio(order_count, F.sum(order_count).over(year_spot_window)).alias(
                "order_share"
            ),
            ratio(
                F.sum(fallback_count).over(year_spot_window),
                F.sum(order_count).over(year_spot_window),
            ).alias("fallback_rate"),
        )
    )


def balance_subtotals(balances: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Compute balance subtotals for every combination of report filters.

    ``filter_mask`` has a 1 for each filter column a row is grouped by, which distinguishes a null value from a
    subtotal. The cube expands its input sixteenfold, so orders are pre-aggregated by route.
    """
    route_totals = balances.groupBy(
        "route_key", m.ship_year(), "is_spot", "service_request"
    ).agg(m.orders(), m.compared_orders(), m.total_balance())
    return (
        with_route_attributes(route_totals, dim_route, "operating_region")
        .cube(*FILTER_COLUMNS)
        .agg(
            F.concat(
                *((1 - F.grouping(name)).cast("string") for name in FILTER_COLUMNS)
            ).alias("filter_mask"),
            F.count_distinct("route_key").alias("routes"),
            *m.sum_measures("orders", "compared_orders", "total_balance"),
        )
        .select(
            "filter_mask",
            *FILTER_COLUMNS,
            "orders",
            "compared_orders",
            "routes",
            "total_balance",
        )
    )
