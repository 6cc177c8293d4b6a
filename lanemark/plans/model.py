"""The dependency graph of the cost model's steps."""

from __future__ import annotations

import os
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanemark.params import DEFAULT_PARAMS, Params
from lanemark.plans import (
    balance,
    calendar,
    changes,
    charges,
    contracts,
    earlier_cost,
    fact,
    rates,
    scope,
    tendering_type,
    tenders,
    timeline,
)
from lanemark.sources.extracts import Extracts
from lanemark.sources.scratch import materialize

# If any of these steps is overridden, change headers and positions are joined at most once.
_CHANGE_STEPS = {
    "changes",
    "timed_changes",
    "moments",
    "boundaries",
    "timeline",
    "custody",
    "takeovers",
}


class FreightModel:
    """Expose every step from the source tables to the cost balance as a lazy DataFrame.

    Accessing an attribute only builds a query plan, except that inputs a step would otherwise recompute are
    materialized first: fleet order changes for the earlier cost, and fleet orders for the fact table. Any step can be
    overridden, usually with a stored table, and all downstream steps then use the override.
    """

    def __init__(
        self, sources: Extracts, params: Params = DEFAULT_PARAMS, **overrides: DataFrame
    ):
        for name in overrides:
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise ValueError(f"the model has no step named {name}")
        self.spark = sources.spark
        self.sources = sources
        self.params = params
        self._given = overrides
        vars(self).update(overrides)

    @classmethod
    def open(
        cls, spark: SparkSession, source: Source, params: Params | None = None
    ) -> FreightModel:
        """Create a model from a directory of source tables or reuse an existing one, applying ``params`` if set."""
        if isinstance(source, FreightModel):
            return cls(source.sources, params, **source._given) if params else source
        return cls(Extracts(spark, os.fspath(source)), params or DEFAULT_PARAMS)

    def with_params(self, **settings: object) -> FreightModel:
        """Return a copy of this model with the given parameters replaced."""
        return FreightModel(
            self.sources, replace(self.params, **settings), **self._given
        )

    def using(self, **overrides: DataFrame) -> FreightModel:
        """Return a copy of this model with the given steps overridden."""
        return FreightModel(self.sources, self.params, **(self._given | overrides))

    def deriving(self, *step_names: str) -> FreightModel:
        """Return a copy of this model that recomputes the named steps, dropping any overrides for them."""
        remaining_overrides = {
            name: df for name, df in self._given.items() if name not in step_names
        }
        return FreightModel(self.sources, self.params, **remaining_overrides)

    def reading(self, **tables: DataFrame) -> FreightModel:
        """Return a copy of this model with the given source tables replaced.

        Step overrides are dropped because they were derived from the old tables.
        """
        return FreightModel(self.sources.replacing(**tables), self.params)

    # Orders

    @cached_property
    def orders(self) -> DataFrame:
        return scope.filter_eligible_orders(
            self.sources["transport_orders"], self.params
        )

    @cached_property
    def fleet_orders(self) -> DataFrame:
        return scope.filter_by_execution(self.orders, "FLEET")

    @cached_property
    def routed_orders(self) -> DataFrame:
        return scope.with_route(self.orders, self.sources["dim_route"])

    @cached_property
    def routed_fleet_orders(self) -> DataFrame:
        return scope.with_route(self.fleet_orders, self.sources["dim_route"])

    # Benchmark rates

    @cached_property
    def tendering_types(self) -> DataFrame:
        return tendering_type.latest_tendering_type(
            self.orders, self.sources["transport_order_change_log"]
        )

    @cached_property
    def shipments(self) -> DataFrame:
        return charges.get_external_shipments(self.orders, self.params)

    @cached_property
    def classified_shipments(self) -> DataFrame:
        return charges.classify_shipments(self.shipments, self.tendering_types)

    @cached_property
    def routed_shipments(self) -> DataFrame:
        return charges.join_regular_routes(
            self.classified_shipments, self.sources["dim_route"]
        )

    @cached_property
    def truckload_charges(self) -> DataFrame:
        return charges.truckload_charges(
            self.sources["freight_order_charges"], self.params
        )

    @cached_property
    def base_charges(self) -> DataFrame:
        return charges.join_shipment_charges(self.shipments, self.truckload_charges)

    @cached_property
    def routed_amounts(self) -> DataFrame:
        """One row per routed shipment and charge with a non-null ``amount`` in EUR."""
        amounts = self.truckload_charges.select(
            charges.ORDER_NUMBER_COLUMN, F.col("target_amount_eur").alias("amount")
        )
        return charges.join_shipment_charges(
            self.routed_shipments, amounts.filter(F.isnotnull("amount"))
        )

    @cached_property
    def order_bills(self) -> DataFrame:
        return charges.order_bills(self.truckload_charges)

    @cached_property
    def bills(self) -> DataFrame:
        return charges.shipment_bills(
            self.shipments, self.order_bills, self.tendering_types
        )

    @cached_property
    def routed_bills(self) -> DataFrame:
        return charges.join_regular_routes(self.bills, self.sources["dim_route"])

    @cached_property
    def benchmark_rates(self) -> DataFrame:
        return rates.benchmark_rates(self.bills, self.params.with_order_lists)

    @cached_property
    def route_month_benchmarks(self) -> DataFrame:
        return rates.route_month_benchmarks(self.routed_bills)

    # Tendering

    @cached_property
    def awards(self) -> DataFrame:
        return tenders.get_awarded_tender_events(
            self.fleet_orders,
            self.sources["tendering_process"],
            self.sources["tendering_steps"],
            self.sources["tendering_requests"],
            self.sources["tendering_responses"],
            self.sources["carrier_master"],
        )

    @cached_property
    def award_sequences(self) -> DataFrame:
        return tenders.award_sequences(self.awards, self.params)

    @cached_property
    def direct_orders(self) -> DataFrame:
        return tenders.find_direct_fleet_orders(
            self.orders, self.sources["tendering_requests"], self.params
        )

    @cached_property
    def handovers(self) -> DataFrame:
        return tenders.find_tender_handovers(
            self.award_sequences, self.direct_orders, self.params
        )

    @cached_property
    def excluded_orders(self) -> DataFrame:
        return self.handovers.filter("is_excluded").select("order_id")

    @cached_property
    def spot_bids(self) -> DataFrame:
        return tenders.spot_bids(
            self.sources["tendering_steps"],
            self.sources["tendering_requests"],
            self.sources["tendering_responses"],
        )

    @cached_property
    def lowest_bids(self) -> DataFrame:
        return tenders.get_lowest_spot_bids(
            self.sources["tendering_steps"],
            self.sources["tendering_requests"],
            self.sources["tendering_responses"],
        )

    @cached_property
    def fleet_bids(self) -> DataFrame:
        """The lowest bids for fleet orders. May also include other orders."""
        if "lowest_bids" in self._given:
            return self.lowest_bids
        tables = (
            self.sources[f"tendering_{name}"]
            for name in ("steps", "requests", "responses")
        )
        return tenders.get_lowest_spot_bids(*tables, orders=self.fleet_orders)

    # Change history

    @cached_property
    def changes(self) -> DataFrame:
        return changes.get_order_changes(
            self.fleet_orders,
            self.sources["change_header"],
            self.sources["change_position"],
        )

    @cached_property
    def timed_changes(self) -> DataFrame:
        """Changes with a valid timestamp. May contain duplicates; ``events`` is the deduplicated version."""
        return changes.timed_changes(self.changes)

    @cached_property
    def events(self) -> DataFrame:
        return self.timed_changes.distinct()

    @cached_property
    def unreadable_changes(self) -> DataFrame:
        return changes.unreadable_changes(self.changes).distinct()

    @cached_property
    def amount_changes(self) -> DataFrame:
        return changes.net_amount_changes(self.events, self.params)

    @cached_property
    def moments(self) -> DataFrame:
        return timeline.aggregate_carrier_events(self.timed_changes, self.params)

    @cached_property
    def boundaries(self) -> DataFrame:
        return timeline.find_carrier_boundaries(self.moments, self.params)

    @cached_property
    def timeline(self) -> DataFrame:
        return timeline.build_carrier_timeline(
            timeline.build_carrier_windows(self.boundaries), self.params
        )

    @cached_property
    def custody(self) -> DataFrame:
        return timeline.custody(self.timeline)

    @cached_property
    def takeovers(self) -> DataFrame:
        return timeline.fleet_takeovers(self.custody)

    # Alternative costs and cost balance

    @cached_property
    def cost_candidates(self) -> DataFrame:
        model = self
        if not self._given.keys() & _CHANGE_STEPS:
            model = self.using(timed_changes=materialize(self.timed_changes))
        return earlier_cost.cost_candidates(
            model.takeovers, model.timed_changes, self.params
        )

    @cached_property
    def chosen_costs(self) -> DataFrame:
        return earlier_cost.chosen_costs(self.cost_candidates)

    @cached_property
    def earlier_costs(self) -> DataFrame:
        return earlier_cost.earlier_assigned_cost(
            self.chosen_costs, self.excluded_orders, self.params
        )

    @cached_property
    def rank_1_rates(self) -> DataFrame:
        return contracts.rank_1_rates(
            self.routed_fleet_orders, self.sources["contract_rates"]
        )

    @cached_property
    def benchmark_lookup(self) -> DataFrame:
        if self.params.benchmark_grain == "route_month":
            return fact.build_route_month_lookup(self.route_month_benchmarks)
        return fact.build_cell_lookup(
            self.with_params(with_order_lists=False).benchmark_rates
        )

    @cached_property
    def fact(self) -> DataFrame:
        orders = materialize(self.routed_fleet_orders)
        model = self.using(
            fleet_orders=orders.drop("route_key"), routed_fleet_orders=orders
        )
        return fact.fleet_order_fact(
            orders,
            model.earlier_costs,
            model.fleet_bids,
            model.benchmark_lookup,
            model.rank_1_rates,
        )

    @cached_property
    def balances(self) -> DataFrame:
        """The fact rows with their rule, alternative cost and balance. This is the base table for all reports."""
        return balance.with_balance(self.fact, self.params)

    @cached_property
    def calendar(self) -> DataFrame:
        return calendar.build_fleet_calendar(self.fleet_orders)


# The input to every query: a directory of source tables or a preconfigured model, such as one backed by
# catalog tables or by its own published steps.
Source = str | os.PathLike | FreightModel
