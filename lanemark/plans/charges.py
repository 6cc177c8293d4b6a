"""Full-truckload charges billed by external carriers, in EUR."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.functions.money import STORED_UNIT, eur_factor
from lanemark.operators.joins import skew_join
from lanemark.params import Params
from lanemark.plans.scope import filter_by_execution, with_route
from lanemark.plans.tendering_type import explode_rate_classes

ORDER_NUMBER_COLUMN = "freight_order_number"


def get_external_shipments(orders: DataFrame, params: Params) -> DataFrame:
    """Return the distinct external carrier shipments with a ship date before the as-of date."""
    shipped_orders = filter_by_execution(orders, "OUTSIDE").filter(
        F.col("ship_date") < params.as_of_date
    )
    return shipped_orders.select(
        F.col("order_id").alias(ORDER_NUMBER_COLUMN),
        "ship_date",
        "ship_month",
        "source_location_id",
        "source_location_name",
        "destination_location_id",
        "destination_location_name",
        "unloading_stop_count",
        "total_distance_km",
    ).distinct()


def truckload_charges(freight_order_charges: DataFrame, params: Params) -> DataFrame:
    """The distinct full-truckload charge lines. One in an unknown currency stays, without an amount in EUR."""
    amount = F.col("charge_amount")
    amount_eur = amount * eur_factor(
        F.col("document_currency"), params.eur_rates, unknown_currency="null"
    )
    return (
        freight_order_charges.filter(F.col("delivery_mode") == "FTL")
        .select(
            ORDER_NUMBER_COLUMN,
            F.col("created_timestamp").alias("spend_created_timestamp"),
            "transportation_mode",
            "delivery_mode",
            "transport_mode_detail",
            "document_currency",
            "carrier_id",
            (amount * STORED_UNIT).cast("decimal(18,2)").alias("charged_amount_local"),
            amount_eur.cast("decimal(22,4)").alias("target_amount_eur"),
        )
        .distinct()
    )


def join_shipment_charges(shipments: DataFrame, charges: DataFrame) -> DataFrame:
    """Return one row per shipment and charge. Both inputs are already deduplicated, so duplicates cannot fan out."""
    return skew_join(shipments, charges, ORDER_NUMBER_COLUMN)


def classify_shipments(shipments: DataFrame, tendering_types: DataFrame) -> DataFrame:
    """Return one row per shipment and ``rate_class`` of its order."""
    return explode_rate_classes(
        skew_join(shipments, _select_class_flags(tendering_types), ORDER_NUMBER_COLUMN)
    )


def _select_class_flags(tendering_types: DataFrame) -> DataFrame:
    return tendering_types.select(
        F.col("order_id").alias(ORDER_NUMBER_COLUMN), "is_spot", "is_non_spot"
    )


def join_regular_routes(shipments: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Return the shipments on regular routes, with ``route_key``, ``year_month`` and ``ship_year``."""
    routed = with_route(shipments, dim_route, "inner")
    return routed.withColumnRenamed("ship_month", "year_month").withColumn(
        "ship_year", F.year("ship_date")
    )


def order_bills(charges: DataFrame) -> DataFrame:
    """Aggregate each order's charges into the sum (``billed_eur``) and count (``charge_count``) of its EUR amounts.

    These are sufficient to compute averages and keep the shipment join many-to-one, however many charges an order has.
    """
    return charges.groupBy(ORDER_NUMBER_COLUMN).agg(
        F.sum("target_amount_eur").alias("billed_eur"),
        F.count("target_amount_eur").alias("charge_count"),
    )


def shipment_bills(
    shipments: DataFrame, bills: DataFrame, tendering_types: DataFrame
) -> DataFrame:
    """Join shipments to their order's billed totals, returning one row per shipment and ``rate_class``.

    Bills and tendering types are both already partitioned by order number, so joining them first needs no shuffle.
    """
    return explode_rate_classes(
        skew_join(
            shipments,
            bills.join(_select_class_flags(tendering_types), ORDER_NUMBER_COLUMN),
            ORDER_NUMBER_COLUMN,
        )
    )


def charges_to_bills(charges: DataFrame) -> DataFrame:
    """Add the ``billed_eur`` and ``charge_count`` columns of :func:`order_bills` to individual charge lines."""
    amount = F.col("target_amount_eur")
    return charges.withColumns(
        {"billed_eur": amount, "charge_count": amount.isNotNull().cast("bigint")}
    )
