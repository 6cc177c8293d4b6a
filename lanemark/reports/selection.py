"""Filters for running any report on a subset of fleet orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanemark.functions.dates import month_of
from lanemark.operators.joins import skew_join
from lanemark.plans.model import FreightModel
from lanemark.reports.carriers import deduplicate_carriers


def filter_model(model: FreightModel, condition: Column | str) -> FreightModel:
    """Return a model whose fact table has only the orders matching ``condition``, usable as any report's source.

    The condition may reference the fact and balance columns, ``ship_month`` and ``ship_year``, the attributes of
    the order's route, and ``carrier_name`` and ``carrier_type`` of its previously assigned carrier.
    """
    carriers = deduplicate_carriers(model.sources["carrier_master"])
    carriers = carriers.selectExpr(
        "carrier_id AS earlier_assigned_carrier_id", "carrier_name", "carrier_type"
    )
    orders = model.balances.withColumns(
        {"ship_month": month_of("ship_date"), "ship_year": F.year("ship_date")}
    )
    orders = skew_join(orders, model.sources["dim_route"], "route_key", "left")
    orders = skew_join(orders, carriers, "earlier_assigned_carrier_id", "left").filter(
        condition
    )
    fleet_orders = model.fleet_orders.join(orders, "order_key", "left_semi")
    return model.deriving("balances").using(
        fact=orders.select(model.fact.columns), fleet_orders=fleet_orders
    )
