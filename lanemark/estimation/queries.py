"""Query entry points for the estimation models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanemark.estimation import (
    bid_strength,
    cost_curves,
    forecast,
    outside_cost,
    price_index,
    rejections,
    segments,
)
from lanemark.params import Params
from lanemark.plans.model import FreightModel, Source
from lanemark.sources.warehouse import Warehouse


def route_month_effects(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Estimate a rate for every route and month from a base rate per route and a monthly price index."""
    return price_index.fit_route_month_effects(
        FreightModel.open(spark, source, params).routed_amounts
    )


def route_rate_forecast(
    spark: SparkSession, source: Source, params: Params | None = None, months: int = 3
) -> DataFrame:
    """Forecast route rates for the last ``months`` months before the as-of date, using only earlier months."""
    model = FreightModel.open(spark, source, params)
    return forecast.forecast_route_rates(
        model.route_month_benchmarks, model.params.month_start(months), months
    )


def fleet_cost_curves(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Estimate the fleet's fixed cost and cost per kilometre by region and year."""
    model = FreightModel.open(spark, source, params)
    return cost_curves.fit_fleet_cost_curves(
        model.routed_fleet_orders, model.sources["dim_route"]
    )


def carrier_bid_strength(spark: SparkSession, source: Source) -> DataFrame:
    """Score carriers by how often they underbid each other in spot tenders."""
    return bid_strength.estimate_carrier_bid_strength(
        FreightModel.open(spark, source).spot_bids
    )


def route_segments(
    spark: SparkSession, source: Source, params: Params | None = None
) -> DataFrame:
    """Cluster the fleet's routes into four segments by order volume and spot, loss and fallback shares."""
    return segments.with_segments(
        segments.build_route_profiles(FreightModel.open(spark, source, params).balances)
    )


def outside_cost_model(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Estimate each fleet order's external carrier cost, evaluating on the external orders of the as-of year."""
    model = FreightModel.open(spark, source, params)
    return outside_cost.estimate_outside_costs(
        model, Warehouse(spark, target_dir), model.params.year_start
    )


def tender_rejection_model(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Train on tender requests sent before the as-of year and predict the rejection probability of the rest."""
    model = FreightModel.open(spark, source, params)
    return rejections.predict_rejections(
        model.sources, Warehouse(spark, target_dir), model.params.year_start
    )
