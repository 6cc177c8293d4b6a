"""The calendar dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.functions.dates import iso_year, month_of, week_start


def calendar(date_ranges: DataFrame) -> DataFrame:
    """Explode each inclusive ``first_day`` to ``last_day`` range into one row per day, with calendar attributes."""
    day = F.col("calendar_date")
    return date_ranges.select(
        F.explode(F.sequence("first_day", "last_day")).alias("calendar_date")
    ).select(
        day,
        F.year(day).alias("calendar_year"),
        F.quarter(day).alias("calendar_quarter"),
        F.month(day).alias("calendar_month"),
        month_of(day).alias("year_month"),
        iso_year(day).alias("iso_year"),
        F.weekofyear(day).alias("iso_week"),
        (F.weekday(day) + 1).alias("day_of_week"),
        week_start(day).alias("week_start"),
    )


def build_fleet_calendar(fleet_orders: DataFrame) -> DataFrame:
    """Build a calendar of the full years spanning the fleet's ship dates, with daily order counts."""
    day = F.col("calendar_date")
    ship_dates = fleet_orders.select(F.col("ship_date").alias("calendar_date")).filter(
        day.isNotNull()
    )
    date_range = ship_dates.agg(
        F.trunc(F.min(day), "year").alias("first_day"),
        F.make_date(F.year(F.max(day)), F.lit(12), F.lit(31)).alias("last_day"),
    )
    daily_counts = ship_dates.groupBy(day).agg(F.count("*").alias("fleet_orders"))
    return (
        calendar(date_range)
        .join(daily_counts, "calendar_date", "left")
        .fillna({"fleet_orders": 0})
    )
