"""Route benchmark forecasts for upcoming months whose charges have not been posted yet."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanemark.benchmarks.thin_months import SERIES_KEYS
from lanemark.estimation.features import clamp, time_features
from lanemark.functions.dates import month_of
from lanemark.plans.rates import RATE_CLASSES
from lanemark.sources.scratch import materialize

# Monthly log rates further than this from the series median are assumed to reflect credits or typos and are clipped.
_RESIDUAL_CLIP = 0.15
# Half-life of the exponential decay applied to observation weights.
_HALF_LIFE_DAYS = 365


def forecast_route_rates(
    route_month_benchmarks: DataFrame,
    start: date,
    horizon_months: int = 3,
    min_history: int = 3,
) -> DataFrame:
    """Forecast rates per route and rate class for ``horizon_months`` months from ``start``, using only earlier months.

    Individual routes are too sparse to estimate trend or seasonality, so both are fitted once for the whole market.
    Each route's level is a robust mean of its rates after removing the market effect, weighted towards recent months
    and months with more orders. ``last_rate`` and ``actual_rate`` are included for comparison.
    """
    rates = materialize(_unpivot_positive_rates(route_month_benchmarks))
    history = rates.filter(F.col("month") < start)
    series_window = Window.partitionBy(*SERIES_KEYS)
    market_effect = _fit_market_effect(history, start)
    level = F.log("rate") - market_effect
    weight = F.sqrt("orders") * F.pow(
        2, F.datediff("month", F.max("month").over(series_window)) / _HALF_LIFE_DAYS
    )
    levels = (
        history.withColumns({"level": _clip_around_median(level), "weight": weight})
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("history_months"),
            F.max_by("rate", "month").alias("last_rate"),
            (F.sum(F.col("level") * F.col("weight")) / F.sum("weight")).alias("level"),
        )
        .filter(F.col("history_months") >= min_history)
    )
    forecast_months = F.array(
        *(F.add_months(F.lit(start), offset) for offset in range(horizon_months))
    )
    return (
        levels.withColumn("month", F.explode(forecast_months))
        .join(rates.filter(F.col("month") >= start), [*SERIES_KEYS, "month"], "left")
        .select(
            *SERIES_KEYS,
            month_of("month").alias("year_month"),
            "history_months",
            "last_rate",
            F.col("rate").alias("actual_rate"),
            F.greatest(
                F.round(F.exp(F.col("level") + market_effect), 2), F.lit(0.01)
            ).alias("forecast_rate"),
        )
    )


def _unpivot_positive_rates(route_month_benchmarks: DataFrame) -> DataFrame:
    rate_structs = (
        F.struct(
            F.lit(rate_class).alias("rate_class"),
            F.col(f"avg_{column_label}_rate_cost").alias("rate"),
            F.col(f"sample_orders_{column_label}").alias("orders"),
        )
        for rate_class, column_label in RATE_CLASSES.items()
    )
    month = F.col("year_month").try_cast("date").alias("month")
    return route_month_benchmarks.select(
        "route_key", month, F.inline(F.array(*rate_structs))
    ).filter(F.col("rate") > 0)


def _clip_around_median(value: Column) -> Column:
    median = F.median(value).over(Window.partitionBy(*SERIES_KEYS))
    return clamp(value, median - _RESIDUAL_CLIP, median + _RESIDUAL_CLIP)


def _fit_market_effect(history: DataFrame, start: date) -> Column:
    """Fit trend and seasonality on log rates demeaned within each series, and return an expression over ``month``."""
    features = time_features(F.col("month"), start).values()
    series_window = Window.partitionBy(*SERIES_KEYS)
    demeaned = history.withColumn(
        "log_rate", _clip_around_median(F.log("rate"))
    ).select(
        (F.col("log_rate") - F.avg("log_rate").over(series_window)).alias("label"),
        array_to_vector(
            F.array(
                *(feature - F.avg(feature).over(series_window) for feature in features)
            )
        ).alias("features"),
        F.sqrt("orders").alias("weight"),
    )
    if not (observation_count := history.count()):
        return F.lit(0.0)
    regression = LinearRegression(
        solver="normal", regParam=1 / observation_count, weightCol="weight"
    )
    slopes = regression.fit(demeaned).coefficients
    return sum(
        feature * float(slope) for feature, slope in zip(features, slopes, strict=True)
    )
