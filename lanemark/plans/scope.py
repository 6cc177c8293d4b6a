"""Filter the orders in scope for the analysis and add their execution type and route."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanemark.functions.dates import timestamp_literal, month_of
from lanemark.functions.predicates import like_any
from lanemark.operators.joins import skew_join
from lanemark.params import Params

LANE_KEYS = ("source_location_id", "destination_location_id")


def filter_eligible_orders(transport_orders: DataFrame, params: Params) -> DataFrame:
    """Return non-cancelled orders that have an ``order_id`` and match the market, year and document filters.

    Adds ``ship_month`` and ``execution``: FLEET if the mode or carrier matches an internal fleet pattern, OUTSIDE if
    both are non-null and neither matches, otherwise UNKNOWN.
    """
    is_fleet = like_any(F.col("transport_mode"), params.fleet_mode_patterns) | like_any(
        F.col("carrier_code"), params.fleet_carrier_patterns
    )
    return transport_orders.filter(
        F.isnotnull("order_id")
        & F.col("market_org").isin(*params.markets)
        & F.col("document_category").isin(*params.document_categories)
        & _is_created_in_years(params.years)
        & (F.col("lifecycle_status") != "CANCELLED")
        & F.isnotnull("document_type")
        & ~F.col("document_type").isin(*params.excluded_document_types)
    ).withColumns(
        {
            "execution": F.when(is_fleet, "FLEET")
            .when(~is_fleet, "OUTSIDE")
            .otherwise("UNKNOWN"),
            "ship_month": month_of("ship_date"),
        }
    )


def _is_created_in_years(years: Sequence[int]) -> Column:
    """Match the creation year using a timestamp range, which supports predicate pushdown, unlike ``year()``."""
    created_at = F.col("created_timestamp")
    min_year, max_year = min(years), max(years)
    in_range = (created_at >= timestamp_literal(date(min_year, 1, 1))) & (
        created_at < timestamp_literal(date(max_year + 1, 1, 1))
    )
    return (
        in_range
        if len(set(years)) == max_year - min_year + 1
        else in_range & F.year(created_at).isin(*years)
    )


def filter_by_execution(orders: DataFrame, execution: str) -> DataFrame:
    return orders.filter(F.col("execution") == execution)


def with_route(df: DataFrame, dim_route: DataFrame, how: str = "left") -> DataFrame:
    """Look up ``route_key`` by source and destination. Duplicate lanes in ``dim_route`` resolve to the smallest key."""
    routes = dim_route.groupBy(*LANE_KEYS).agg(F.min("route_key").alias("route_key"))
    return skew_join(df, routes, LANE_KEYS, how)


def with_route_attributes(
    df: DataFrame, dim_route: DataFrame, *attributes: str
) -> DataFrame:
    """Left join the given ``dim_route`` attributes on ``route_key``, keeping rows without a route."""
    return skew_join(
        df, dim_route.select("route_key", *attributes), "route_key", "left"
    )


def get_latest_ship_dates(orders: DataFrame) -> DataFrame:
    """Return the latest non-null ``ship_date`` per ``order_id``, since several orders can share an ID."""
    return (
        orders.filter(F.isnotnull("ship_date"))
        .groupBy("order_id")
        .agg(F.max("ship_date").alias("ship_date"))
    )
