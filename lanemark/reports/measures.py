"""Measures shared across reports. An order counts as *compared* if its ``cost_balance`` is not null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compared(balances: DataFrame) -> DataFrame:
    return balances.filter(F.isnotnull("cost_balance"))


def filter_routed_orders(balances: DataFrame) -> DataFrame:
    return balances.filter(F.isnotnull("route_key"))


def ship_year() -> Column:
    return F.year("ship_date").alias("ship_year")


def is_loss() -> Column:
    return F.col("cost_balance") < 0


def orders() -> Column:
    return F.count("*").alias("orders")


def compared_orders() -> Column:
    return F.count("cost_balance").alias("compared_orders")


def loss_orders() -> Column:
    return F.count_if(is_loss()).alias("loss_orders")


def total_balance() -> Column:
    return F.sum("cost_balance").alias("total_balance")


def total_alternative_cost() -> Column:
    return F.sum("alternative_cost").alias("total_alternative_cost")


def sum_measures(*measures: str) -> list[Column]:
    """Roll up additive measures to a coarser grain."""
    return [F.sum(name).alias(name) for name in measures]
