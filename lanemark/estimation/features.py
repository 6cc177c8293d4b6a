"""Feature engineering helpers shared across models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_FEATURES = ("years", "season_sine", "season_cosine")

_DAYS_PER_YEAR = 365.25
# Cap the trend so that a mistyped year cannot extrapolate it over centuries.
_MAX_TREND_YEARS = 10
_ROWS_PER_TASK = 500_000


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp ``value`` to the range ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def time_features(date_col: Column, origin: date) -> dict[str, Column]:
    """Return a trend in years since ``origin`` and annual seasonality terms, keyed by ``TIME_FEATURES``."""
    years = F.datediff(date_col, F.lit(origin)) / _DAYS_PER_YEAR
    angle = years * 2 * math.pi
    trend = clamp(years, -_MAX_TREND_YEARS, _MAX_TREND_YEARS)
    return dict(zip(TIME_FEATURES, (trend, F.sin(angle), F.cos(angle)), strict=True))


def repartition_deterministically(
    df: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort rows so that their partition and order depend only on the unique ``key``.

    This makes fits reproducible, since iterative solvers initialize by row position and amplify rounding errors.
    """
    return df.repartition(row_count // _ROWS_PER_TASK + 1, *key).sortWithinPartitions(
        *key
    )
