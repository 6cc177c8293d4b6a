"""Balance trends. Window functions run on weekly or monthly totals, so partitions hold at most one row per period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanemark.functions.dates import (
    iso_year,
    month_to_index,
    month_of,
    index_to_month,
    week_start,
)
from lanemark.functions.money import ratio
from lanemark.reports import measures as m
from lanemark.sources.scratch import materialize

_COMPARISON_LAG_MONTHS = {"change_on_previous_month": 1, "change_on_previous_year": 12}


def trend_monthly(balances: DataFrame) -> DataFrame:
    """Return the balance, MoM and YoY changes and YTD total for every month from the first to the last shipment."""
    month = F.col("month")
    total = F.col("total_balance")
    monthly = materialize(
        balances.filter(F.isnotnull("ship_date"))
        .groupBy(month_to_index(month_of("ship_date")).alias("month"))
        .agg(m.orders(), m.compared_orders(), m.total_balance())
    )
    month_range = monthly.agg(
        F.min(month).alias("first_month"), F.max(month).alias("last_month")
    )
    trend = month_range.select(
        "first_month", F.explode(F.sequence("first_month", "last_month")).alias("month")
    )
    trend = trend.join(monthly, "month", "left")
    for lag in _COMPARISON_LAG_MONTHS.values():
        trend = trend.join(
            monthly.select((month + lag).alias("month"), total.alias(f"before_{lag}")),
            "month",
            "left",
        )

    ytd_window = Window.partitionBy(F.floor(month / 12)).orderBy(month)
    return trend.fillna(0).select(
        index_to_month(month).alias("ship_month"),
        "orders",
        "compared_orders",
        total,
        *(
            F.when(
                month - lag >= F.col("first_month"), total - F.col(f"before_{lag}")
            ).alias(name)
            for name, lag in _COMPARISON_LAG_MONTHS.items()
        ),
        F.sum(total).over(ytd_window).alias("year_to_date_balance"),
    )


def trend_weekly(balances: DataFrame) -> DataFrame:
    """Return the balance per market and ISO week, with a rolling four-calendar-week total and per-order average."""
    four_week_window = (
        Window.partitionBy("market_org")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-21, 0)
    )
    rolling_balance = F.sum("total_balance").over(four_week_window)
    return (
        balances.filter(F.isnotnull("ship_date"))
        .groupBy("market_org", week_start("ship_date").alias("week_start"))
        .agg(m.orders(), m.compared_orders(), m.total_balance())
        .select(
            "market_org",
            "week_start",
            iso_year("week_start").alias("iso_year"),
            F.weekofyear("week_start").alias("iso_week"),
            "orders",
            "compared_orders",
            "total_balance",
            rolling_balance.alias("four_week_balance"),
            ratio(
                rolling_balance, F.sum("compared_orders").over(four_week_window)
            ).alias("four_week_average"),
        )
    )


def route_loss_streaks(balances: DataFrame, min_months: int = 2) -> DataFrame:
    """Find streaks of at least ``min_months`` consecutive calendar months in which a route lost money."""
    loss_months = (
        m.compared(m.filter_routed_orders(balances))
        .filter(F.isnotnull("ship_date"))
        .groupBy("route_key", month_of("ship_date").alias("month"))
        .agg(m.compared_orders(), m.total_balance())
        .filter(F.col("total_balance") < 0)
    )
    # Gaps and islands: month index minus row number is constant across consecutive months, identifying the streak.
    streak_id = month_to_index("month") - F.row_number().over(
        Window.partitionBy("route_key").orderBy("month")
    )
    return (
        loss_months.withColumn("streak", streak_id)
        .groupBy("route_key", "streak")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").cast("int").alias("months"),
            *m.sum_measures("compared_orders", "total_balance"),
            F.min(F.struct("total_balance", "month"))["month"].alias("worst_month"),
        )
        .filter(F.col("months") >= min_months)
        .drop("streak")
    )
