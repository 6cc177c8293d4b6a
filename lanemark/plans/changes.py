"""Timestamped carrier, amount and resource changes parsed from fleet order change documents.

Each save of an order writes one header (order and time) and one position per changed field (old and new value).
Both are deduplicated before any join, so that duplicates cause neither join fan-out nor partition skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanemark.functions.dates import parse_timestamp
from lanemark.functions.money import eur_factor, parse_amount
from lanemark.functions.predicates import like_any
from lanemark.operators.joins import skew_join
from lanemark.params import Params

# Fields whose change history the model tracks.
TRACKED_FIELDS = ("CARRIER_ID", "NET_AMOUNT", "RESOURCE_ID")

POSITION_COLUMNS = ("field_name", "old_value", "new_value", "old_currency")
EVENT_COLUMNS = ("order_id", "change_number", "change_timestamp", *POSITION_COLUMNS)


def get_order_change_headers(change_header: DataFrame) -> DataFrame:
    """Return transport order change headers with ``change_timestamp``, which is null if parsing fails."""
    headers = change_header.filter(F.col("object_class") == "TRANSPORT_ORDER")
    return headers.withColumn(
        "change_timestamp", parse_timestamp("change_date", "change_time")
    )


def join_order_change_headers(orders: DataFrame, change_header: DataFrame) -> DataFrame:
    """Join orders to their deduplicated change headers, keeping the raw date and time only where parsing failed."""
    is_unparseable = F.isnull("change_timestamp")
    headers = get_order_change_headers(change_header).select(
        F.col("object_id").alias("order_key"),
        "change_number",
        "change_timestamp",
        *(
            F.when(is_unparseable, F.col(name)).alias(name)
            for name in ("change_date", "change_time")
        ),
    )
    return skew_join(
        headers.distinct(), orders.select("order_key", "order_id"), "order_key"
    ).drop("order_key")


def filter_tracked_positions(change_position: DataFrame) -> DataFrame:
    """Return the distinct changes to tracked fields.

    Rows are dropped if either value is null or contains a hyphen, which marks a reversal or a technical ID.
    """
    has_hyphen = F.col("old_value").contains("-") | F.col("new_value").contains("-")
    tracked = change_position.filter(
        F.col("field_name").isin(*TRACKED_FIELDS) & ~has_hyphen
    )
    return tracked.select("change_number", *POSITION_COLUMNS).distinct()


def get_order_changes(
    orders: DataFrame, change_header: DataFrame, change_position: DataFrame
) -> DataFrame:
    """Return all tracked changes for the given orders, including those with an unparseable timestamp.

    Duplicates can remain when one change document covers several orders with the same order number. The carrier
    timeline and earlier cost only use max aggregations, so they can skip the cost of deduplication.
    """
    return join_change_positions(
        join_order_change_headers(orders, change_header),
        filter_tracked_positions(change_position),
    )


def join_change_positions(headers: DataFrame, positions: DataFrame) -> DataFrame:
    return skew_join(headers, positions, "change_number")


def timed_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(F.isnotnull("change_timestamp")).select(*EVENT_COLUMNS)


def unreadable_changes(changes: DataFrame) -> DataFrame:
    """Return the changes with an unparseable timestamp, including their raw date and time."""
    return changes.filter(F.isnull("change_timestamp")).select(
        "order_id", "change_number", "change_date", "change_time", *POSITION_COLUMNS
    )


def is_carrier_change() -> Column:
    return F.col("field_name") == "CARRIER_ID"


def is_fleet_resource_change(params: Params) -> Column:
    """Return whether the change assigns a fleet truck to the order."""
    is_fleet_truck = like_any(F.lower("new_value"), params.fleet_resource_patterns)
    return (F.col("field_name") == "RESOURCE_ID") & is_fleet_truck


def get_eur_conversion_factor(currency: Column, params: Params) -> Column:
    """Turns an amount from a change document into EUR. Unlike on charges, an unknown currency is taken to be EUR."""
    return eur_factor(currency, params.eur_rates, unknown_currency="as_eur")


def net_amount_changes(events: DataFrame, params: Params) -> DataFrame:
    """Return amount changes with the position columns replaced by new and old EUR amounts (null if non-numeric)."""
    currency = F.col("old_currency")
    factor = get_eur_conversion_factor(currency, params)
    amount_columns = {
        "amount_eur": parse_amount(F.col("new_value")) * factor,
        "previous_amount_eur": parse_amount(F.col("old_value")) * factor,
        "source_currency": currency,
    }
    return (
        events.filter("field_name = 'NET_AMOUNT'")
        .withColumns(amount_columns)
        .drop(*POSITION_COLUMNS)
    )
