"""Refresh the whole reporting model in a single resumable run."""

from __future__ import annotations

import hashlib
import logging
import operator
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.functions.money import TOTAL_TYPE, to_cents
from lanemark.jobs import publish
from lanemark.plans.model import FreightModel
from lanemark.sources.tables import BatchId
from lanemark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Step(NamedTuple):
    """A table, its publish function, and the model step that the stored table replaces for downstream tables."""

    table: str
    publish: Callable[[FreightModel, Warehouse, BatchId], DataFrame]
    serves_as: str | None = None


# Columns summed to compute each table's control total.
CONTROL_COLUMNS = {
    "benchmark_rates": ("spot_order_count", "non_spot_order_count"),
    "earlier_assigned_cost": ("earlier_assigned_cost",),
    "fleet_order_fact": ("df_cost_corrected",),
    "cost_balance": ("cost_balance",),
    "route_month_benchmarks": ("sample_orders_spot", "sample_orders_non_spot"),
    "dim_calendar": ("fleet_orders",),
}

STEPS = (
    Step("shipment_bills", publish.shipment_bills, "bills"),
    Step("benchmark_rates", publish.benchmark_rates, "benchmark_rates"),
    Step("earlier_assigned_cost", publish.earlier_assigned_cost, "earlier_costs"),
    Step(
        "route_month_benchmarks",
        publish.route_month_benchmarks,
        "route_month_benchmarks",
    ),
    Step("fleet_order_fact", publish.fleet_order_fact, "fact"),
    Step("cost_balance", publish.cost_balance),
    Step("dim_calendar", publish.dim_calendar),
    Step("dim_route", publish.dim_route),
    Step("dim_carrier", publish.dim_carrier),
)


def refresh(
    model: FreightModel,
    warehouse: Warehouse,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> list[str]:
    """Publish the tables that this run has not completed yet, in dependency order, and return their names.

    Each table records the run that wrote it. By default the run id is derived from the source files and parameters,
    so a restart skips completed tables while new source data or a parameter change rebuilds everything.
    """
    if stop_after not in (None, *(step.table for step in STEPS)):
        raise ValueError(f"the reporting model has no table named {stop_after}")
    model.sources.check()
    run = BatchId(run_id or _compute_run_id(model))
    built_tables = []
    for step in STEPS:
        table = warehouse[step.table]
        if table.has_applied(run):
            log.info("%s is already done in run %s", step.table, run.name)
            published_df = table.read()
        else:
            log.info("building %s in run %s", step.table, run.name)
            published_df = step.publish(model, warehouse, run)
            built_tables.append(step.table)
        if step.table == stop_after:
            break
        if step.serves_as:
            model = model.using(**{step.serves_as: published_df})
    return built_tables


def _compute_run_id(model: FreightModel) -> str:
    return hashlib.sha256(
        f"{model.sources.fingerprint()} {model.params!r}".encode()
    ).hexdigest()[:16]


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total of each published table, for reconciliation between runs."""

    def summarize_table(name: str, columns: tuple[str, ...]) -> DataFrame:
        total = reduce(
            operator.add, (F.zeroifnull(F.sum(column)) for column in columns)
        )
        return (
            warehouse[name]
            .read()
            .agg(
                F.count("*").alias("row_count"),
                to_cents(total, TOTAL_TYPE).alias("control_total"),
            )
            .select(F.lit(name).alias("table_name"), "*")
        )

    return reduce(
        DataFrame.unionByName,
        (summarize_table(*entry) for entry in CONTROL_COLUMNS.items()),
    )


def load_published_model(model: FreightModel, warehouse: Warehouse) -> FreightModel:
    """Return the model backed by its published tables, so that reports do not rescan the raw history."""
    return model.using(
        **{
            step.serves_as: warehouse[step.table].read()
            for step in STEPS
            if step.serves_as
        }
    )
