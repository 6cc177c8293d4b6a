"""Query entry points for the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanemark.params import Params
from lanemark.plans.model import FreightModel, Source
from lanemark.reports import carriers, method, orders, overview, routes, trends
from lanemark.sources.scratch import materialize
from lanemark.sources.warehouse import Warehouse


def kpi_overview(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the executive KPIs: orders, fleet cost, alternative cost and balance."""
    return overview.kpi_overview(FreightModel.open(spark, source, params).balances)


def regional_performance(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Rank the operating regions by their yearly balance."""
    model = FreightModel.open(spark, source, params)
    return overview.regional_performance(model.balances, model.sources["dim_route"])


def tender_mix(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the share of each comparison rule among spot and non-spot orders, per year."""
    return overview.tender_mix(FreightModel.open(spark, source, params).balances)


def balance_subtotals(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Publish precomputed balance subtotals so that any combination of report filters can be served by a lookup."""
    model = FreightModel.open(spark, source, params)
    subtotals = overview.balance_subtotals(model.balances, model.sources["dim_route"])
    return Warehouse(spark, target_dir)["balance_subtotals"].replace(subtotals)


def trend_monthly(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the monthly balance with month-over-month and year-over-year changes and a year-to-date total."""
    return trends.trend_monthly(FreightModel.open(spark, source, params).balances)


def trend_weekly(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the balance per market and ISO week, with a rolling four-week total and per-order average."""
    return trends.trend_weekly(FreightModel.open(spark, source, params).balances)


def route_loss_streaks(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Find streaks of consecutive months in which the fleet lost money on a route."""
    return trends.route_loss_streaks(FreightModel.open(spark, source, params).balances)


def route_profitability(
    spark: SparkSession, source: Source, params: Params | None = None, top: int = 10
) -> DataFrame:
    """Return the most and least profitable routes."""
    model = FreightModel.open(spark, source, params)
    return routes.route_profitability(model.balances, model.sources["dim_route"], top)


def route_tooltips(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return each route's order count, median balance, most frequent rule, worst order and recent monthly balances."""
    model = FreightModel.open(spark, source, params)
    return routes.route_tooltips(model.balances, model.params)


def drillthrough(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    selection: str | None = None,
) -> DataFrame:
    """Return fleet orders with route and carrier details, optionally filtered by the SQL predicate ``selection``."""
    model = FreightModel.open(spark, source, params)
    return routes.drillthrough(
        model.balances,
        model.sources["dim_route"],
        model.sources["carrier_master"],
        selection,
    )


def order_drillthrough(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return the orders on each region's least profitable route."""
    model = FreightModel.open(spark, source, params)
    return routes.worst_route_drillthrough(
        model.balances, model.sources["dim_route"], model.sources["carrier_master"]
    )


def carrier_opportunity(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Compute the saving or loss from taking over each external carrier's orders."""
    model = FreightModel.open(spark, source, params)
    return carriers.carrier_opportunity(model.balances, model.sources["carrier_master"])


def deviation_orders(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Return orders whose absolute balance is at least ``params.deviation_threshold``."""
    model = FreightModel.open(spark, source, params)
    return orders.deviation_orders(model.balances, model.params.deviation_threshold)


def loss_concentration(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Rank all loss-making orders with their cumulative share of the total loss (Pareto analysis)."""
    return orders.loss_concentration(FreightModel.open(spark, source, params).balances)


def balance_audit_sample(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    sample_size: int = 25,
    seed: int = 1,
) -> DataFrame:
    """Return a reproducible random sample of orders, stratified by rule and year, for manual review."""
    return orders.audit_sample(
        FreightModel.open(spark, source, params).balances, sample_size, seed
    )


def cheapest_contract_baseline(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Each fleet order compared the traditional way, with the cheapest contract on its route."""
    model = FreightModel.open(spark, source, params)
    return method.cheapest_contract_baseline(
        model.routed_fleet_orders, model.sources["contract_rates"], model.params
    )


def baseline_overstatement(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Compute how much the cheapest-contract baseline overstates the fleet's losses on each route."""
    model = FreightModel.open(spark, source, params)
    return method.baseline_overstatement(
        model.balances, cheapest_contract_baseline(spark, model)
    )


def alternative_cost_agreement(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Compute pairwise agreement metrics for the five alternative costs, to evaluate the rule priority."""
    return method.alternative_cost_agreement(
        FreightModel.open(spark, source, params).fact
    )


def benchmark_coverage_gaps(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Report why no benchmark rate matched each order that has no comparison."""
    model = FreightModel.open(spark, source, params).with_params(with_order_lists=False)
    model = model.using(benchmark_rates=materialize(model.benchmark_rates))
    return method.benchmark_coverage_gaps(
        model.balances, model.fleet_orders, model.benchmark_rates
    )
