"""Window functions over partitions that are too large for one task.

``Window.partitionBy(key)`` sorts all rows of a key in a single task. Here a key's rows are first split into *slices*:
contiguous ranges of the sequence, identified by ``SLICE_COLUMN``. Each slice is processed independently, and only its
first and last rows are combined with those of the key's other slices. Results do not depend on the slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_COLUMN = "_slice"
WEEK_SECONDS = 7 * 24 * 3600

NamedColumns = Mapping[str, Column | str]


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign slices by range partitioning, whose sampled bounds keep slice sizes similar regardless of skew."""
    return df.repartitionByRange(*keys, *order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def week_slice(epoch_seconds: Column) -> Column:
    """Return the weekly slice id. For rows unique per key and second, this bounds the slice size without sampling."""
    return F.floor(epoch_seconds / WEEK_SECONDS)


def add_window_columns(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    previous: NamedColumns | None = None,
    following: NamedColumns | None = None,
    latest: NamedColumns | None = None,
    running: NamedColumns | None = None,
    total: NamedColumns | None = None,
) -> DataFrame:
    """Add window function columns over each key's ordered rows. ``order_by`` must have no ties within a key.

    Each keyword-only argument maps output column names to source columns or expressions:

    * ``previous`` and ``following``: the value in the row before (lag) or after (lead);
    * ``latest``: the last non-null value up to and including the current row (forward fill);
    * ``running``: the sum up to and including the current row, and ``total``: the sum over the whole key. The summed
      values must not be null.

    Lag and lead take two shuffles and the others three, in a linear plan that reads its input once.
    """
    previous, following, latest, running, total = (
        dict(columns or {}) for columns in (previous, following, latest, running, total)
    )
    is_first = F.col("_is_first")
    is_last = F.col("_is_last")

    slice_window = Window.partitionBy(*keys, SLICE_COLUMN)
    slice_ordered = slice_window.orderBy(*order_by)
    slice_running = slice_ordered.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    df = sliced_df.withColumns(
        {
            "_is_first": F.row_number().over(slice_ordered) == 1,
            "_is_last": F.lead(SLICE_COLUMN).over(slice_ordered).isNull(),
            **{
                name: F.lag(value).over(slice_ordered)
                for name, value in previous.items()
            },
            **{
                name: F.lead(value).over(slice_ordered)
                for name, value in following.items()
            },
            **{
                name: F.last(value, ignorenulls=True).over(slice_running)
                for name, value in latest.items()
            },
            **{
                name: F.sum(value).over(slice_running)
                for name, value in (running | total).items()
            },
        }
    )

    # A key's slice boundary rows share one window partition; interior rows stay in their slice and pass through.
    boundary_window = Window.partitionBy(*keys, "_inner_slice")
    boundary_ordered = boundary_window.orderBy(*order_by)
    boundary_running = boundary_ordered.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    boundary_preceding = boundary_ordered.rowsBetween(Window.unboundedPreceding, -1)

    def replace_when(condition: Column, value: Column, name: str) -> Column:
        return F.when(condition, value).otherwise(F.col(name))

    def sum_slice_totals(name: str) -> Column:
        return F.sum(F.when(is_last, F.col(name)))

    df = df.withColumn(
        "_inner_slice", F.when(~is_first & ~is_last, F.col(SLICE_COLUMN))
    ).withColumns(
        {
            **{
                name: replace_when(is_first, F.lag(value).over(boundary_ordered), name)
                for name, value in previous.items()
            },
            **{
                name: replace_when(is_last, F.lead(value).over(boundary_ordered), name)
                for name, value in following.items()
            },
            **{
                name: replace_when(
                    is_first,
                    F.last(name, ignorenulls=True).over(boundary_running),
                    name,
                )
                for name in latest
            },
            **{
                f"_before_{name}": F.when(
                    is_first, sum_slice_totals(name).over(boundary_preceding)
                )
                for name in running
            },
            **{
                name: F.when(is_first, sum_slice_totals(name).over(boundary_window))
                for name in total
            },
        }
    )

    # Propagate the cross-slice results from each slice's first row to its remaining rows.
    if latest or running or total:
        df = df.withColumns(
            {
                **{
                    name: F.last(name, ignorenulls=True).over(slice_running)
                    for name in latest | total
                },
                **{
                    name: F.col(name)
                    + F.zeroifnull(F.first(f"_before_{name}").over(slice_running))
                    for name in running
                },
            }
        )
    return df.drop(
        "_is_first",
        "_is_last",
        "_inner_slice",
        *(f"_before_{name}" for name in running),
    )


def find_first_after_last(
    sliced_df: DataFrame,
    keys: Sequence[str],
    last: str,
    first: str,
    also_last: Sequence[str] = (),
) -> DataFrame:
    """Return, per key, the maximum of column ``last`` and the smallest value of column ``first`` that exceeds it.

    Both columns hold a position in the sequence (or a struct that starts with one) on qualifying rows and null
    elsewhere. If ``last`` is always null, the minimum of ``first`` is returned. ``also_last`` names additional columns
    to take the maximum of. The aggregation is associative, so it runs once per slice and once over the partial results.
    """
    df = sliced_df
    for group_cols in ([*keys, SLICE_COLUMN], keys):
        df = df.withColumn(last, F.max(last).over(Window.partitionBy(*group_cols)))
        is_after_last = F.isnull(last) | (F.col(first) > F.col(last))
        df = df.groupBy(*group_cols).agg(
            F.min(F.when(is_after_last, F.col(first))).alias(first),
            *(F.max(name).alias(name) for name in (last, *also_last)),
        )
    return df
