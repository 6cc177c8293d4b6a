"""Query entry points for the benchmark analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanemark.benchmarks import backtest, sourcing, spread, thin_months
from lanemark.params import Params
from lanemark.plans.model import FreightModel, Source


def benchmark_carry_forward(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Forward-fill missing monthly route benchmarks for up to three months."""
    model = FreightModel.open(spark, source, params)
    return thin_months.forward_fill_rates(model.route_month_benchmarks, model.params)


def rolling_route_benchmarks(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Compute route benchmarks over a rolling three-month window to smooth small samples."""
    return thin_months.compute_rolling_benchmarks(
        FreightModel.open(spark, source, params).routed_bills
    )


def relay_benchmarks(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Price each route by the cheapest path of benchmarked routes from its origin to its destination."""
    model = FreightModel.open(spark, source, params)
    return thin_months.compute_relay_benchmarks(
        model.routed_bills, model.sources["dim_route"], model.params
    )


def approx_rate_quantiles(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Compute approximate p10, p50 and p90 rates per route and rate class."""
    return spread.compute_rate_quantiles(
        FreightModel.open(spark, source, params).routed_amounts
    )


def charge_outliers(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Find outlier charges that are far enough from their route's median to distort its average."""
    return spread.find_charge_outliers(
        FreightModel.open(spark, source, params).routed_amounts
    )


def clipped_benchmark_rates(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Compute yearly route rates, iteratively removing outlier charges until none remain."""
    return spread.compute_clipped_rates(
        FreightModel.open(spark, source, params).routed_amounts
    )


def benchmark_backtest(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Compute the leave-one-out error of benchmark cell averages by sample size."""
    return backtest.compute_leave_one_out_errors(
        FreightModel.open(spark, source, params).bills
    )


def spot_premium(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Compute the spot market premium over contract rates for each route."""
    return sourcing.compute_spot_premium(
        FreightModel.open(spark, source, params).route_month_benchmarks
    )


def fleet_route_candidates(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Find routes where the fleet is cheaper per order than outside carriers."""
    model = FreightModel.open(spark, source, params)
    return sourcing.find_fleet_route_candidates(
        model.routed_fleet_orders,
        model.shipments,
        model.order_bills,
        model.sources["dim_route"],
    )


def contract_rate_compliance(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Check whether carriers billed contract orders within two percent of their agreed rate."""
    model = FreightModel.open(spark, source, params)
    contracts = model.sources["contract_rates"]
    carriers = model.sources["carrier_master"]
    return sourcing.check_contract_rate_compliance(
        model.routed_shipments, model.truckload_charges, contracts, carriers
    )
