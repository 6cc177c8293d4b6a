"""Exact percentiles and ranks, computed without loading a whole group into one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanemark.operators.sequences import (
    SLICE_COLUMN,
    add_window_columns,
    assign_range_slices,
)

_NUM_SALT_BUCKETS = 1024


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return ``value_count`` and one percentile column per entry of ``fractions`` for each key, ignoring nulls.

    The percentile for fraction p is the value at position ``p * (n - 1)`` among the n sorted values, interpolated
    linearly; decimals stay decimals. Spark's built-in ``percentile`` collects all distinct values of a group in one
    buffer. Here equal values are counted before the shuffle and their positions come from a sliced running count.
    """
    value_counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_count"))
    )
    cumulative_counts = add_window_columns(
        assign_range_slices(value_counts, keys, [value_col]),
        keys,
        [value_col],
        running={"_through": "_count"},
        total={"_all": "_count"},
    )

    def get_value_at(position: Column) -> Column:
        return F.min(F.when(F.col("_through") > position, F.col(value_col)))

    def interpolate_percentile(fraction: float) -> Column:
        position = (F.col("_all") - 1) * F.lit(Decimal(str(fraction)))
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position % 1)

    return cumulative_counts.groupBy(*keys).agg(
        F.max("_all").alias("value_count"),
        *(
            interpolate_percentile(fraction).alias(name)
            for name, fraction in fractions.items()
        ),
    )


def rank_descending(
    df: DataFrame, value_col: str, row_key: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``: one plus the number of rows with a greater ``value_col``. ``row_key`` must be unique."""
    order_by = [F.desc(value_col), F.col(row_key)]
    numbered_df = add_window_columns(
        assign_range_slices(df, [], order_by),
        [],
        order_by,
        previous={"_above": value_col},
        running={"_place": F.lit(1)},
    )
    is_new_rank = (F.col("_place") == 1) | ~F.col(value_col).eqNullSafe(F.col("_above"))
    ranked_df = add_window_columns(
        numbered_df,
        [],
        order_by,
        latest={rank_col: F.when(is_new_rank, F.col("_place"))},
    )
    return ranked_df.drop(SLICE_COLUMN, "_above", "_place")


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``place``. ``order_by`` must have no ties.

    For ``n`` up to ``windowGroupLimitThreshold``, Spark applies the limit in each task before the shuffle. Above the
    threshold, each key is salted and the limit is first applied per salt bucket.
    """
    partition_specs: list[Sequence[Column | str]] = [keys]
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        partition_specs.insert(
            0, [*keys, F.pmod(F.hash(*df.columns), F.lit(_NUM_SALT_BUCKETS))]
        )
    for partition_cols in partition_specs:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        df = df.withColumn("place", row_number).filter(F.col("place") <= n)
    return df
