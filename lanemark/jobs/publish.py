"""One publish function per table of the reporting model. Each overwrites its table and returns the stored rows.

Validation runs on the staged rows before they are published, so a failed check leaves the previous table in place.
Auxiliary tables are published before the main table, whose ``batch`` therefore marks the whole step as complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.operators.checks import DataError, require_key
from lanemark.plans.balance import BALANCE_COLUMNS, build_rule_dimension
from lanemark.plans.model import FreightModel
from lanemark.plans.rates import ROUTE_MONTH_KEYS
from lanemark.sources.scratch import materialize
from lanemark.sources.tables import BatchId
from lanemark.sources.warehouse import Warehouse


def shipment_bills(
    model: FreightModel, warehouse: Warehouse, batch: BatchId | None = None
) -> DataFrame:
    """Publish the bills used for benchmarks at every grain, so that a refresh scans the change log only once."""
    return warehouse["shipment_bills"].replace(model.bills, batch)


def benchmark_rates(
    model: FreightModel, warehouse: Warehouse, batch: BatchId | None = None
) -> DataFrame:
    return warehouse["benchmark_rates"].replace(model.benchmark_rates, batch)


def route_month_benchmarks(
    model: FreightModel, warehouse: Warehouse, batch: BatchId | None = None
) -> DataFrame:
    def validate(df: DataFrame) -> None:
        require_key(df, ROUTE_MONTH_KEYS, "route_month_benchmarks")

    return warehouse["route_month_benchmarks"].replace(
        model.route_month_benchmarks, batch, validate
    )


def _quarantine_unreadable_changes(
    model: FreightModel, warehouse: Warehouse
) -> FreightModel:
    """Publish unparseable changes and their count; return a model with materialized changes to avoid rejoining them."""
    model = model.using(changes=materialize(model.changes))
    quarantined = warehouse["unreadable_changes"].replace(model.unreadable_changes)
    warehouse["unreadable_change_count"].replace(
        quarantined.agg(F.count("*").alias("unreadable_changes"))
    )
    return model


def order_change_events(
    model: FreightModel, warehouse: Warehouse, batch: BatchId | None = None
) -> DataFrame:
    return warehouse["order_change_events"].replace(
        _quarantine_unreadable_changes(model, warehouse).events, batch
    )


def earlier_assigned_cost(
    model: FreightModel, warehouse: Warehouse, batch: BatchId | None = None
) -> DataFrame:
    costs = _quarantine_unreadable_changes(model, warehouse).earlier_costs
    return warehouse["earlier_assigned_cost"].replace(costs, batch)


def fleet_order_fact(
    model: FreightModel, warehouse: Warehouse, batch: BatchId | None = None
) -> DataFrame:
    def validate(df: DataFrame) -> None:
        row_count = require_key(
            df, ["order_key"], "a lookup offers more than one row for an order"
        )
        if row_count != (expected_count := model.fleet_orders.count()):
            raise DataError(
                f"fleet_order_fact has {row_count} rows for {expected_count} fleet orders"
            )

    return warehouse["fleet_order_fact"].replace(model.fact, batch, validate)


def cost_balance(
    model: FreightModel, warehouse: Warehouse, batch: BatchId | None = None
) -> DataFrame:
    warehouse["dim_cost_balance_source"].replace(build_rule_dimension(model.spark))
    return warehouse["cost_balance"].replace(
        model.balances.select(*BALANCE_COLUMNS), batch
    )


def dim_calendar(
    model: FreightModel, warehouse: Warehouse, batch: BatchId | None = None
) -> DataFrame:
    return warehouse["dim_calendar"].replace(model.calendar, batch)


def dim_route(
    model: FreightModel, warehouse: Warehouse, batch: BatchId | None = None
) -> DataFrame:
    return warehouse["dim_route"].replace(model.sources["dim_route"], batch)


def dim_carrier(
    model: FreightModel, warehouse: Warehouse, batch: BatchId | None = None
) -> DataFrame:
    return warehouse["dim_carrier"].replace(model.sources["carrier_master"], batch)
