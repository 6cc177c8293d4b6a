"""Grouped means with iterative outlier removal (sigma clipping)."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from functools import reduce
from itertools import count
from math import isqrt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lanemark.operators.joins import skew_join
from lanemark.sources.scratch import materialize

# Values are split into two halves of this many digits, so that sums of their products fit Spark's 38-digit precision.
_HALF_DIGITS = 11
_HALF = 10**_HALF_DIGITS
_UNSCALED_DECIMAL_TYPE = f"decimal({2 * _HALF_DIGITS},0)"


def compute_clipped_means(
    df: DataFrame, keys: Sequence[str], value_col: str, num_stddevs: float
) -> DataFrame:
    """Return ``value_count``, ``kept_count``, ``rounds``, ``raw_mean`` and ``clipped_mean`` for each group.

    Each iteration removes all values strictly more than ``num_stddevs`` population standard deviations from the mean
    of the remaining values. The check uses integer arithmetic, so a value exactly on the boundary is retained at any
    magnitude. Groups are never collected: an iteration is one distributed aggregation over the unconverged groups,
    which yields the range of values to retain.
    ``value_col`` must be a decimal of at most 22 digits. Neither it nor any key may be null.
    """
    value_type = df.schema[value_col].dataType
    if getattr(value_type, "precision", 38) > 2 * _HALF_DIGITS or num_stddevs < 1:
        raise ValueError(
            f"{value_col} must be a decimal of at most {2 * _HALF_DIGITS} digits, and deviations at least 1"
        )
    scale_factor = 10**value_type.scale
    unscaled_df = materialize(
        df.select(
            *keys,
            (F.col(value_col) * scale_factor)
            .cast(_UNSCALED_DECIMAL_TYPE)
            .alias("units"),
        )
    )

    inliers, stats_history = unscaled_df, []
    for iteration in count():
        observation = Observation()
        group_stats = _compute_group_stats(
            inliers, keys, Fraction(str(num_stddevs))
        ).withColumn("rounds", F.lit(iteration))
        stats_history.append(
            materialize(
                group_stats.observe(observation, F.count("range").alias("changing"))
            )
        )
        if not observation.get["changing"]:
            break
        bounds = stats_history[-1].filter(F.isnotnull("range")).select(*keys, "range.*")
        inliers = skew_join(unscaled_df, bounds, keys).filter(
            F.col("units").between(F.col("low"), F.col("high"))
        )

    mean = F.col("total").cast("double") / F.col("size") / scale_factor
    return (
        reduce(DataFrame.union, stats_history)
        .groupBy(*keys)
        .agg(
            F.max("size").alias("value_count"),
            F.min("size").alias("kept_count"),
            F.max("rounds").alias("rounds"),
            F.min_by(mean, "rounds").alias("raw_mean"),
            F.max_by(mean, "rounds").alias("clipped_mean"),
        )
    )


def _compute_group_stats(
    df: DataFrame, keys: Sequence[str], num_stddevs: Fraction
) -> DataFrame:
    """Return each group's ``size``, ``total`` and the ``range`` to retain next, which is null once it has converged."""
    unscaled = F.col("units")
    half_type = f"decimal({_HALF_DIGITS},0)"
    upper = F.expr(f"units div {_HALF}").cast(half_type)
    lower = (unscaled % _HALF).cast(half_type)
    product_sums = (
        F.sum((a * b).cast("decimal(38,0)"))
        for a, b in ((upper, upper), (upper, lower), (lower, lower))
    )
    size = F.count("*")
    total = F.sum(unscaled.cast("decimal(38,0)"))
    bounds = _compute_clip_bounds(
        num_stddevs, F.min(unscaled), F.max(unscaled), size, total, *product_sums
    )
    return df.groupBy(*keys).agg(
        size.alias("size"), total.alias("total"), bounds.alias("range")
    )


def _compute_clip_bounds(num_stddevs: Fraction, *aggregates: Column) -> Column:
    """Return the inclusive bounds of the values to retain, or null if there are no outliers.

    A value x is retained if ``(n * x - sum(x))**2 <= num_stddevs**2 * (n * sum(x**2) - sum(x)**2)``. These terms can
    overflow Spark's decimals, so a UDF evaluates them with Python's arbitrary-precision integers.
    """

    @F.udf(
        f"low {_UNSCALED_DECIMAL_TYPE}, high {_UNSCALED_DECIMAL_TYPE}", useArrow=True
    )
    def compute_bounds(*stats):
        (
            min_value,
            max_value,
            size,
            total,
            upper_squares,
            cross_products,
            lower_squares,
        ) = map(int, stats)
        sum_squares = (
            upper_squares * _HALF**2 + 2 * cross_products * _HALF + lower_squares
        )
        margin = (
            isqrt(num_stddevs.numerator**2 * (size * sum_squares - total**2))
            // num_stddevs.denominator
        )
        low = max(min_value, -((margin - total) // size))
        high = min(max_value, (total + margin) // size)
        return (
            None
            if (low, high) == (min_value, max_value)
            else {"low": Decimal(low), "high": Decimal(high)}
        )

    return compute_bounds(*aggregates)
