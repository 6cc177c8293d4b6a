"""Rate estimates for routes and months with few or no outside orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.functions.dates import month_to_index, month_of, index_to_month
from lanemark.functions.money import TOTAL_TYPE, mean_in_cents
from lanemark.operators.paths import find_shortest_paths
from lanemark.params import Params
from lanemark.plans.charges import ORDER_NUMBER_COLUMN
from lanemark.plans.rates import ROUTE_MONTH_KEYS, unpivot_rates
from lanemark.sources.scratch import materialize

SERIES_KEYS = ("route_key", "rate_class")


def _explode_to_later_months(df: DataFrame, max_age: int) -> DataFrame:
    """Explode each row into its own ``month`` and the next ``max_age`` months, with the offset in ``age_months``."""
    exploded = df.withColumn(
        "age_months", F.explode(F.sequence(F.lit(0), F.lit(max_age)))
    )
    return exploded.withColumn(
        "month", month_to_index("year_month") + F.col("age_months")
    )


def forward_fill_rates(
    route_month_benchmarks: DataFrame, params: Params, max_age: int = 3
) -> DataFrame:
    """Forward-fill missing rates per route and rate class for at most ``max_age`` months, up to the last full month."""
    observed = unpivot_rates(route_month_benchmarks, ROUTE_MONTH_KEYS)
    observation = F.struct(
        "rate", F.col("year_month").alias("source_month"), "age_months"
    )
    return (
        _explode_to_later_months(observed, max_age)
        .filter(F.col("month") < month_to_index(month_of(F.lit(params.as_of_date))))
        .groupBy(*SERIES_KEYS, "month")
        .agg(F.min_by(observation, "age_months").alias("at"))
        .select(
            *SERIES_KEYS, index_to_month(F.col("month")).alias("year_month"), "at.*"
        )
    )


def compute_rolling_benchmarks(
    routed_bills: DataFrame, window_months: int = 3
) -> DataFrame:
    """For each month with charges, compute the mean charge over the ``window_months`` calendar months ending with it."""
    # Track contributing months in a bitmask so that distinct orders and months can be counted in a single pass.
    order_totals = (
        _explode_to_later_months(
            routed_bills.filter(F.col("charge_count") > 0), window_months - 1
        )
        .groupBy(*SERIES_KEYS, "month", ORDER_NUMBER_COLUMN)
        .agg(
            F.sum("billed_eur").alias("billed_eur"),
            F.sum("charge_count").alias("charge_count"),
            F.bit_or(F.expr("shiftleft(1L, age_months)")).alias("ages"),
        )
    )
    return (
        order_totals.groupBy(
            *SERIES_KEYS, index_to_month(F.col("month")).alias("year_month")
        )
        .agg(
            F.sum("charge_count").alias("charge_count"),
            F.count("*").alias("order_count"),
            F.bit_count(F.bit_or("ages")).alias("months_with_charges"),
            mean_in_cents(F.sum("billed_eur"), F.sum("charge_count")).alias(
                "rolling_rate"
            ),
            (F.bit_or("ages").bitwiseAND(1) == 1).alias("has_own_charge"),
        )
        .filter("has_own_charge")
        .drop("has_own_charge")
    )


def compute_relay_benchmarks(
    routed_bills: DataFrame,
    dim_route: DataFrame,
    params: Params,
    lookback_months: int = 12,
) -> DataFrame:
    """Price each route by the cheapest path over routes with contract charges in the last ``lookback_months`` full months.

    This provides an estimate for routes with no charges and reveals routes that cost more than an indirect path.
    """
    ship_date = F.col("ship_date")
    is_recent = (ship_date >= params.month_start(lookback_months)) & (
        ship_date < params.month_start(0)
    )
    direct_costs = (
        routed_bills.filter(is_recent & (F.col("rate_class") == "NON_SPOT"))
        .groupBy("route_key")
        .agg(
            mean_in_cents(F.sum("billed_eur"), F.sum("charge_count")).alias(
                "direct_cost"
            )
        )
        .filter(F.col("direct_cost") > 0)
    )
    routes = dim_route.select(
        "route_key",
        F.col("source_location_id").alias("origin"),
        F.col("destination_location_id").alias("target"),
    )
    routes = materialize(
        routes.filter(F.col("origin") != F.col("target")).join(
            direct_costs, "route_key", "left"
        )
    )
    edges = routes.select(
        "origin", "target", F.col("direct_cost").cast(TOTAL_TYPE).alias("cost")
    ).dropna()
    return routes.join(find_shortest_paths(edges, routes), ["origin", "target"]).select(
        "route_key",
        "direct_cost",
        F.col("cost").alias("relay_cost"),
        F.col("hops").alias("legs"),
    )
