"""Detect orders that switch between contract and spot tendering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.functions.dates import month_of
from lanemark.operators.sequences import add_window_columns, assign_range_slices
from lanemark.plans.tendering_type import (
    LOG_LINE_COLUMNS,
    build_class_flags,
    get_order_tendering_lines,
)


def tendering_type_switches(orders: DataFrame, change_log: DataFrame) -> DataFrame:
    """Count type changes between an order's consecutive tendering log lines, by month and transition."""
    flags = build_class_flags()
    is_spot = flags["is_spot"]
    is_non_spot = flags["is_non_spot"]
    line_type = (
        F.when(is_spot & is_non_spot, "BOTH")
        .when(is_spot, "SPOT")
        .when(is_non_spot, "NON_SPOT")
    )
    lines = (
        get_order_tendering_lines(orders, change_log)
        .dropna(subset=LOG_LINE_COLUMNS)
        .withColumn("to_type", line_type.otherwise("OTHER"))
    )
    return (
        add_window_columns(
            assign_range_slices(lines, ["order_id"], LOG_LINE_COLUMNS),
            ["order_id"],
            LOG_LINE_COLUMNS,
            previous={"from_type": "to_type"},
        )
        .filter(F.col("from_type") != F.col("to_type"))
        .groupBy(month_of("change_date").alias("switch_month"), "from_type", "to_type")
        .agg(
            F.count("*").alias("switches"), F.count_distinct("order_id").alias("orders")
        )
    )
