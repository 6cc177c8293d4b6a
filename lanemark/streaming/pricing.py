"""Streaming benchmark rates, and alerts for orders that deviate from them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lanemark.jobs.merges import ChargeMerge, Merge, StaticLookup
from lanemark.plans import charges, rates
from lanemark.plans.model import FreightModel
from lanemark.reports.orders import deviation_orders
from lanemark.sources.schemas import SCHEMAS
from lanemark.sources.tables import BatchId


class RouteBenchmarkMerge(ChargeMerge):
    """Maintains the rates per route and month from batches of charges. Duplicate charges are counted once."""

    name = "route_month_benchmarks"
    fixed = ("transport_orders", "transport_order_change_log", "dim_route")
    prepared = {
        "shipments": StaticLookup(
            charges.ORDER_NUMBER_COLUMN, lambda model: model.routed_shipments
        )
    }
    key = rates.ROUTE_MONTH_KEYS
    partition_by = "year_month"

    def derive(self, history: DataFrame) -> DataFrame:
        return rates.route_month_benchmarks(
            charges.charges_to_bills(history.distinct())
        )


class DeviationAlerts(Merge):
    """Prices incoming fleet orders against stored alternative costs and appends an alert for each large deviation.

    Contract rates are looked up for each batch's routes and dates, so they also cover orders not yet in the static
    tables. Alerts are never updated, and a redelivered order does not raise a duplicate alert.
    """

    name = "deviation_orders"
    delivered = ("transport_orders",)
    fixed = tuple(SCHEMAS)
    prepared = {
        "benchmark_lookup": StaticLookup(
            "ship_month", lambda model: model.benchmark_lookup, digits=0
        ),
        "earlier_costs": StaticLookup("order_id", lambda model: model.earlier_costs),
        "fleet_bids": StaticLookup(
            "order_key",
            lambda model: model.lowest_bids.select("order_key", "lowest_spot_bid"),
        ),
    }

    def merge(self, batch: BatchId, batch_model: FreightModel) -> None:
        alerts_table = self.journal("alerts", "order_key")
        if alerts_table.table.has_applied(batch):
            return
        orders = batch_model.fleet_orders
        lookups = {
            name: self.lookup(name).blocks_of(orders, lookup.key)
            for name, lookup in self.prepared.items()
        }
        alerts = deviation_orders(
            batch_model.using(**lookups).balances,
            batch_model.params.deviation_threshold,
        )
        staged, batch_alerts, existing_alerts = alerts_table.receive(
            alerts.dropDuplicates(["order_key"])
        )
        if not alerts_table.by_key(
            existing_alerts, batch_alerts, "left_semi"
        ).isEmpty():
            staged = alerts_table.stage(
                alerts_table.by_key(batch_alerts, existing_alerts, "left_anti")
            )
        alerts_table.append(staged, batch)

    def read(self) -> DataFrame:
        return self.journal("alerts", "order_key").read()
