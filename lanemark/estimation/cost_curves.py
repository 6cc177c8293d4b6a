"""Linear model of in-house fleet cost: a fixed cost plus a rate per kilometre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.plans.scope import with_route_attributes
from lanemark.reports import measures as m


def fit_fleet_cost_curves(
    routed_fleet_orders: DataFrame, dim_route: DataFrame, min_orders: int = 3
) -> DataFrame:
    """Fit a least squares regression of cost on distance for each region and year with multiple distinct distances."""
    cost = F.col("df_cost_corrected")
    distance = F.col("total_distance_km")
    valid_orders = routed_fleet_orders.filter(
        F.isnotnull("ship_date") & (cost > 0) & (distance > 0)
    )
    return (
        with_route_attributes(valid_orders, dim_route, "operating_region")
        .groupBy("operating_region", m.ship_year())
        .agg(
            m.orders(),
            F.regr_intercept(cost, distance).alias("fixed_cost"),
            F.regr_slope(cost, distance).alias("cost_per_km"),
            F.when(F.min(cost) < F.max(cost), F.regr_r2(cost, distance)).alias(
                "r_squared"
            ),
            (F.min(distance) < F.max(distance)).alias("has_slope"),
        )
        .filter(F.col("has_slope") & (F.col("orders") >= min_orders))
        .drop("has_slope")
    )
