"""Classify orders as spot or contract based on their free-text change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanemark.functions.predicates import like_any
from lanemark.operators.joins import skew_join
from lanemark.operators.sequences import add_window_columns, assign_range_slices

# The prefix that marks a tendering type in the log, and the tendering types in each rate class.
TENDERING_TYPE_MARKER = "TENDERING TYPE : "
SPOT_TYPES = ("SPOT_BID", "SPOT_FORWARD")
NON_SPOT_TYPES = ("CONTRACT_PRIMARY", "CONTRACT_BACKUP")

LOG_LINE_COLUMNS = ("change_date", "change_time", "change_description")


def build_class_flags() -> dict[str, Column]:
    """Build the ``is_spot`` and ``is_non_spot`` flags for a log line. A line may match both classes or neither."""
    description = F.col("change_description")
    return {
        "is_spot": like_any(
            description, (f"%{TENDERING_TYPE_MARKER}{name}%" for name in SPOT_TYPES)
        ),
        "is_non_spot": like_any(
            description, (f"%{TENDERING_TYPE_MARKER}{name}%" for name in NON_SPOT_TYPES)
        ),
    }


def filter_tendering_lines(change_log: DataFrame) -> DataFrame:
    """Return the log lines that contain the tendering type marker."""
    return change_log.filter(
        F.col("change_description").contains(TENDERING_TYPE_MARKER)
    ).select("parent_key", *LOG_LINE_COLUMNS)


def with_order_id(log_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join log lines to the given orders to add ``order_id``. Lines of orders that share an ID are combined."""
    return skew_join(log_lines, _build_order_id_lookup(orders).distinct(), "parent_key")


def _build_order_id_lookup(orders: DataFrame) -> DataFrame:
    return orders.select(F.col("order_node_key").alias("parent_key"), "order_id")


def get_latest_line(log_lines: DataFrame, key: str) -> DataFrame:
    """Return the latest log line per key. A null date or time sorts as latest, and the description breaks ties."""
    sort_key = F.struct(
        F.isnull("change_date"),
        "change_date",
        F.isnull("change_time"),
        "change_time",
        "change_description",
    )
    return (
        log_lines.groupBy(key)
        .agg(F.max(sort_key).alias("line"))
        .select(key, *(f"line.{name}" for name in LOG_LINE_COLUMNS))
    )


def latest_tendering_type(orders: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return the latest tendering line and its rate class flags for each ``order_id``.

    The log is the largest source, so map-side aggregation reduces it to one line per order before the join. Orders
    that share a key then cannot cause a join explosion and need no deduplication.
    """
    candidates = skew_join(
        get_latest_line(filter_tendering_lines(change_log), "parent_key"),
        _build_order_id_lookup(orders),
        "parent_key",
    )
    return get_latest_line(candidates, "order_id").withColumns(build_class_flags())


def get_order_tendering_lines(orders: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return the distinct tendering lines for each ``order_id``."""
    return (
        with_order_id(filter_tendering_lines(change_log).distinct(), orders)
        .select("order_id", *LOG_LINE_COLUMNS)
        .distinct()
    )


def tendering_changes(orders: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return each order's distinct tendering lines with a ``recency_rank``, where 1 is the latest."""
    newest_first = [F.desc_nulls_first(name) for name in LOG_LINE_COLUMNS]
    sliced = assign_range_slices(
        get_order_tendering_lines(orders, change_log), ["order_id"], newest_first
    )
    ranked = add_window_columns(
        sliced, ["order_id"], newest_first, running={"recency_rank": F.lit(1)}
    )
    return ranked.select("order_id", *LOG_LINE_COLUMNS, "recency_rank")


def explode_rate_classes(df: DataFrame) -> DataFrame:
    """Explode the two flags into ``rate_class``, one row per true flag. Rows with neither flag set are dropped."""
    rate_classes = F.array(
        F.when(F.col("is_spot"), "SPOT"), F.when(F.col("is_non_spot"), "NON_SPOT")
    )
    exploded = df.withColumn("rate_class", F.explode(rate_classes))
    return exploded.filter(F.isnotnull("rate_class")).drop("is_spot", "is_non_spot")
