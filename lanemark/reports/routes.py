"""Route reports: profitability rankings, tooltips and order-level drillthrough."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanemark.functions.money import total_or_zero
from lanemark.operators.joins import skew_join
from lanemark.operators.ranking import compute_exact_percentiles, get_top_n_per_key
from lanemark.params import Params
from lanemark.plans.scope import with_route_attributes
from lanemark.reports import measures as m
from lanemark.reports.carriers import deduplicate_carriers
from lanemark.sources.scratch import materialize

_ROUTE_DETAIL_COLUMNS = ("operating_region", "lane_city", "lane_country")
_ORDER_KEYS = ("order_key", "order_id", "route_key")
_ORDER_DETAIL_COLUMNS = ("ship_date", "tender_type", "service_request")
_ORDER_MEASURE_COLUMNS = (
    "cost_balance_source_key",
    "df_cost_corrected",
    "alternative_cost",
    "cost_balance",
)


def route_profitability(
    balances: DataFrame, dim_route: DataFrame, top: int = 10
) -> DataFrame:
    """Return the ``top`` routes with the highest (side BEST) and lowest (side WORST) total balance."""
    route_totals = (
        m.compared(m.filter_routed_orders(balances))
        .groupBy("route_key")
        .agg(
            m.compared_orders(),
            total_or_zero("df_cost_corrected").alias("total_fleet_cost"),
            m.total_alternative_cost(),
            m.total_balance(),
        )
    )
    total = F.col("total_balance")
    sort_key = F.when(F.col("side") == "BEST", -total).otherwise(total)
    candidates = route_totals.withColumn("side", F.explode(F.lit(["BEST", "WORST"])))
    top_routes = get_top_n_per_key(
        candidates, ["side"], [sort_key, "route_key"], top
    ).withColumnRenamed("place", "side_rank")
    return with_route_attributes(
        top_routes, dim_route, "lane_city", "operating_region"
    ).select(
        "side",
        "side_rank",
        "route_key",
        "lane_city",
        "operating_region",
        *route_totals.columns[1:],
    )


def route_tooltips(
    balances: DataFrame, params: Params, recent_months: int = 6
) -> DataFrame:
    """Summarize each route. ``recent_balances`` holds the totals of the last full months before the as-of date."""
    columns = (
        "route_key",
        "order_key",
        "ship_date",
        "cost_balance_source_key",
        "cost_balance",
    )
    orders = materialize(m.filter_routed_orders(balances).select(*columns))
    month_starts = {
        f"month_{lag}": params.month_start(lag) for lag in range(recent_months, 0, -1)
    }
    balance = F.col("cost_balance")

    route_rule_stats = orders.groupBy("route_key", "cost_balance_source_key").agg(
        m.orders(),
        F.max("ship_date").alias("last_ship_date"),
        F.min(F.when(balance.isNotNull(), F.struct(balance, "order_key"))).alias(
            "worst"
        ),
        *(
            F.sum(F.when(F.trunc("ship_date", "month") == start, balance)).alias(name)
            for name, start in month_starts.items()
        ),
    )
    route_stats = route_rule_stats.groupBy("route_key").agg(
        *m.sum_measures("orders"),
        F.max("last_ship_date").alias("last_ship_date"),
        F.min("worst")["order_key"].alias("worst_order_key"),
        F.min_by(
            "cost_balance_source_key",
            F.struct(-F.col("orders"), "cost_balance_source_key"),
        ).alias("main_source_key"),
        F.array(*(total_or_zero(name) for name in month_starts)).alias(
            "recent_balances"
        ),
    )
    medians = compute_exact_percentiles(
        orders, ["route_key"], "cost_balance", {"median": 0.5}
    )
    return route_stats.join(medians, "route_key", "left").select(
        "route_key",
        "orders",
        "last_ship_date",
        F.col("median").cast("double").alias("median_balance"),
        "worst_order_key",
        "main_source_key",
        "recent_balances",
    )


def drillthrough(
    balances: DataFrame,
    dim_route: DataFrame,
    carrier_master: DataFrame,
    selection: Column | str | None = None,
) -> DataFrame:
    """Return orders enriched with route and carrier details. ``selection`` may filter on any of their columns."""
    carriers = deduplicate_carriers(carrier_master).select(
        F.col("carrier_id").alias("earlier_assigned_carrier_id"),
        F.col("carrier_name").alias("earlier_carrier_name"),
    )
    orders = with_route_attributes(balances, dim_route, *_ROUTE_DETAIL_COLUMNS)
    orders = skew_join(orders, carriers, "earlier_assigned_carrier_id", "left")
    return (orders if selection is None else orders.filter(selection)).select(
        *_ORDER_KEYS,
        *_ROUTE_DETAIL_COLUMNS,
        *_ORDER_DETAIL_COLUMNS,
        "earlier_carrier_name",
        *_ORDER_MEASURE_COLUMNS,
    )


def worst_route_drillthrough(
    balances: DataFrame, dim_route: DataFrame, carrier_master: DataFrame
) -> DataFrame:
    """Return all orders on each region's least profitable route, with that route's total balance."""
    orders = materialize(
        m.filter_routed_orders(balances).select(
            *_ORDER_KEYS,
            *_ORDER_DETAIL_COLUMNS,
            "earlier_assigned_carrier_id",
            *_ORDER_MEASURE_COLUMNS,
        )
    )
    route_totals = (
        m.compared(orders)
        .groupBy("route_key")
        .agg(F.sum("cost_balance").alias("route_balance"))
    )
    worst_routes = (
        with_route_attributes(route_totals, dim_route, "operating_region")
        .groupBy("operating_region")
        .agg(F.min(F.struct("route_balance", "route_key")).alias("route"))
        .select("route.*")
    )
    details = drillthrough(
        skew_join(orders, worst_routes, "route_key", "left_semi"),
        dim_route,
        carrier_master,
    )
    return skew_join(details, worst_routes, "route_key").select(
        *details.columns, "route_balance"
    )
