"""Consistency checks for source rows that are well-formed but contradict each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanemark.functions.money import STORED_UNIT, TOTAL_TYPE
from lanemark.operators.joins import skew_join
from lanemark.operators.sequences import add_window_columns, assign_range_slices
from lanemark.plans.balance import is_entered_as_spot

_POSTING_DETAILS = (
    "created_timestamp",
    "transportation_mode",
    "delivery_mode",
    "transport_mode_detail",
)


def duplicate_charges(freight_order_charges: DataFrame) -> DataFrame:
    """Find charges that occur more than once with the same order, carrier, currency and amount.

    Identical rows (``posting_count`` 1) are ingestion duplicates, which the benchmarks ignore. Separate postings of
    the same amount are included in the averages; ``excess_local`` is the excess amount in the document currency.
    """
    charge_keys = (
        "freight_order_number",
        "carrier_id",
        "document_currency",
        "charge_amount",
    )
    postings = (
        freight_order_charges.filter(
            F.isnotnull("freight_order_number") & (F.col("charge_amount") != 0)
        )
        .groupBy(*charge_keys, *_POSTING_DETAILS)
        .agg(F.count("*").alias("copies"))
    )
    return (
        postings.groupBy(*charge_keys)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("posting_count"),
            F.min("created_timestamp").alias("first_posted"),
            F.max("created_timestamp").alias("last_posted"),
            ((F.count("*") - 1) * F.col("charge_amount") * STORED_UNIT)
            .cast(TOTAL_TYPE)
            .alias("excess_local"),
        )
        .filter(F.col("row_count") >= 2)
    )


def change_chain_breaks(changes: DataFrame) -> DataFrame:
    """Find changes whose old value differs from the field's previous new value, indicating a missing change."""
    partition_by = ("order_id", "field_name")
    order_by = ("change_timestamp", "change_number", "old_value", "new_value")
    sliced = assign_range_slices(
        changes.select(*partition_by, *order_by).distinct(), partition_by, order_by
    )
    return (
        add_window_columns(
            sliced,
            partition_by,
            order_by,
            previous={
                "previous_timestamp": "change_timestamp",
                "expected_value": "new_value",
            },
        )
        .filter(F.trim("old_value") != F.trim("expected_value"))
        .select(
            *partition_by,
            "change_number",
            "change_timestamp",
            "old_value",
            "previous_timestamp",
            "expected_value",
        )
    )


def location_name_conflicts(orders: DataFrame) -> DataFrame:
    """Return all name variants of locations with more than one name. Variants split a location's benchmark cells."""
    name_variants = (
        orders.selectExpr(
            "stack(2, source_location_id, source_location_name, destination_location_id, destination_location_name)"
            " AS (location_id, location_name)"
        )
        .dropna()
        .groupBy("location_id", "location_name")
        .agg(F.count("*").alias("uses"))
    )
    locations = name_variants.groupBy("location_id").agg(
        F.count("*").alias("name_count"),
        F.min_by("location_name", F.struct(-F.col("uses"), "location_name")).alias(
            "main_name"
        ),
    )
    conflicts = skew_join(
        name_variants, locations.filter(F.col("name_count") >= 2), "location_id"
    )
    return conflicts.withColumn("is_main", F.col("location_name") == F.col("main_name"))


def tender_type_mismatches(
    fleet_orders: DataFrame, tendering_types: DataFrame
) -> DataFrame:
    """Find fleet orders entered as one class but unambiguously logged as the other; these use the wrong benchmark."""

    def to_rate_class(is_spot: Column) -> Column:
        return F.when(is_spot, "SPOT").otherwise("NON_SPOT")

    unambiguous_types = tendering_types.filter(F.col("is_spot") != F.col("is_non_spot"))
    return (
        skew_join(fleet_orders, unambiguous_types, "order_id")
        .filter(is_entered_as_spot() != F.col("is_spot"))
        .select(
            "order_key",
            "order_id",
            "tender_type",
            to_rate_class(is_entered_as_spot()).alias("entered_class"),
            to_rate_class(F.col("is_spot")).alias("logged_class"),
            "change_description",
        )
    )
