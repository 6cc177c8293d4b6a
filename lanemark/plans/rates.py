"""Benchmark rates: the average amount external carriers charged for comparable orders.

The input is *bills*: partial aggregates with an order number, a ``rate_class``, and the sum and count of a subset of
the order's charges. Every average is an exact sum divided by a count, never an average of averages.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanemark.functions.money import mean_in_cents, ratio
from lanemark.functions.predicates import any_null
from lanemark.operators.sequences import SLICE_COLUMN, assign_range_slices
from lanemark.plans.charges import ORDER_NUMBER_COLUMN
from lanemark.plans.scope import LANE_KEYS

CELL_KEYS = (
    "source_location_id",
    "source_location_name",
    "destination_location_id",
    "destination_location_name",
    "ship_month",
    "unloading_stop_count",
)
ROUTE_MONTH_KEYS = ("route_key", "year_month")

# Maps each rate class to the label used in column names.
RATE_CLASSES = {"SPOT": "spot", "NON_SPOT": "non_spot"}
ROUNDED_RATE_COLUMNS = tuple(f"rounded_{label}_rate" for label in RATE_CLASSES.values())


def aggregate_bills_per_order(bills: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate bills to one row per group, rate class and order, so that row counts equal distinct order counts."""
    return bills.groupBy(*keys, "rate_class", ORDER_NUMBER_COLUMN).agg(
        F.sum("billed_eur").alias("billed_eur"),
        F.sum("charge_count").alias("charge_count"),
    )


def _value_if_class(rate_class: str, column: str) -> Column:
    return F.when(F.col("rate_class") == rate_class, F.col(column))


def _class_mean(rate_class: str, divide: Callable[[Column, Column], Column]) -> Column:
    return divide(
        F.sum(_value_if_class(rate_class, "billed_eur")),
        F.sum(_value_if_class(rate_class, "charge_count")),
    )


def _aggregate_by_order_range(order_bills: DataFrame) -> DataFrame:
    """Pre-aggregate bills by cell, rate class and order number range, concatenating each range's order numbers."""
    order_list = F.array_join(F.sort_array(F.collect_list(ORDER_NUMBER_COLUMN)), ", ")
    return (
        assign_range_slices(order_bills, [], [ORDER_NUMBER_COLUMN])
        .groupBy(*CELL_KEYS, "rate_class", SLICE_COLUMN)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("billed_eur", "charge_count", "orders")
            ),
            F.struct(
                F.min(ORDER_NUMBER_COLUMN).alias("first"), order_list.alias("numbers")
            ).alias("piece"),
        )
    )


def has_rate() -> Column:
    """Return true where at least one of the two averages is neither null nor zero."""
    return (F.col("avg_spot_rate_cost") != 0) | (F.col("avg_non_spot_rate_cost") != 0)


def compute_class_rates(bills: DataFrame, rate_class: str) -> DataFrame:
    """Compute the average and sample size of one rate class per cell, including cells without a usable rate."""
    return (
        aggregate_bills_per_order(
            bills.filter(F.col("rate_class") == rate_class), CELL_KEYS
        )
        .groupBy(*CELL_KEYS)
        .agg(
            _class_mean(rate_class, ratio).alias("avg_rate_cost"),
            F.count("*").alias("order_count"),
            F.sum("charge_count").alias("charge_count"),
        )
    )


def benchmark_rates(bills: DataFrame, with_order_lists: bool = True) -> DataFrame:
    """Compute spot and non-spot averages as separate columns, per lane, ship month and stop count.

    Null keys do not match across rate classes, so a cell with a null key gets one row per class.
    ``rounded_*_rate`` hold the averages rounded to cents from the exact sums; orders are compared against these.

    The order lists are the only values that grow with cell size. They are sorted in chunks distributed across all
    tasks, and the final aggregation only concatenates the sorted chunks. ``with_order_lists=False`` omits them;
    :func:`aggregate_bills_per_order` returns the same information as rows.
    """
    measures = []
    for rate_class, label in RATE_CLASSES.items():
        measures.append(_class_mean(rate_class, ratio).alias(f"avg_{label}_rate_cost"))
        measures.append(
            F.sum(_value_if_class(rate_class, "orders")).alias(f"{label}_order_count")
        )
        if with_order_lists:
            chunks = F.sort_array(F.collect_list(_value_if_class(rate_class, "piece")))[
                "numbers"
            ]
            measures.append(
                F.when(F.size(chunks) > 0, F.array_join(chunks, ", ")).alias(
                    f"{label}_order_list"
                )
            )
        measures.append(
            _class_mean(rate_class, mean_in_cents).alias(f"rounded_{label}_rate")
        )

    key_columns = (*LANE_KEYS, "ship_month", "unloading_stop_count")
    order_bills = aggregate_bills_per_order(bills, CELL_KEYS).withColumn(
        "orders", F.lit(1)
    )
    return (
        (_aggregate_by_order_range(order_bills) if with_order_lists else order_bills)
        .withColumn("lone_class", F.when(any_null(CELL_KEYS), F.col("rate_class")))
        .groupBy(*CELL_KEYS, "lone_class")
        .agg(*measures)
        .filter(has_rate())
        .withColumn(
            "lane_month_stops_key",
            F.when(~any_null(key_columns), F.concat_ws("|", *key_columns)),
        )
        .drop("lone_class")
    )


def format_rates_for_display(rates: DataFrame) -> DataFrame:
    """Drop the rounded rate columns and sort by lane, ship month and stop count."""
    return rates.drop(*ROUNDED_RATE_COLUMNS).orderBy(
        *(
            F.asc_nulls_last(name)
            for name in (*LANE_KEYS, "ship_month", "unloading_stop_count")
        )
    )


def compute_route_month_averages(bills: DataFrame) -> DataFrame:
    """Compute rounded averages and order counts per route and month. Bills must already be aggregated per order."""
    return bills.groupBy(*ROUTE_MONTH_KEYS).agg(
        *(
            _class_mean(name, mean_in_cents).alias(f"avg_{label}_rate_cost")
            for name, label in RATE_CLASSES.items()
        ),
        *(
            F.count(_value_if_class(name, ORDER_NUMBER_COLUMN)).alias(
                f"sample_orders_{label}"
            )
            for name, label in RATE_CLASSES.items()
        ),
    )


def route_month_benchmarks(routed_bills: DataFrame) -> DataFrame:
    """Compute rates per route and month, across all stop counts and location name variants."""
    return compute_route_month_averages(
        aggregate_bills_per_order(routed_bills, ROUTE_MONTH_KEYS)
    ).filter(has_rate())


def unpivot_rates(rates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the averages into ``rate_class`` and ``rate`` columns, dropping null rates."""
    wide_rates = rates.select(
        *keys,
        *(
            F.col(f"avg_{label}_rate_cost").alias(name)
            for name, label in RATE_CLASSES.items()
        ),
    )
    return wide_rates.unpivot(
        list(keys), list(RATE_CLASSES), "rate_class", "rate"
    ).filter(F.isnotnull("rate"))
