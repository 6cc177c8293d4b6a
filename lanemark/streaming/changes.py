"""Streaming views of the change documents: change events, fleet takeovers and edit bursts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.history.activity import (
    edit_bursts,
    aggregate_edits_by_slot,
    extract_order_edits,
)
from lanemark.jobs.merges import FLEET_ORDERS, HeaderMerge, Merge
from lanemark.plans import changes, timeline
from lanemark.plans.model import FreightModel
from lanemark.sources.keyed import IncrementalTable, AppendOnlyTable
from lanemark.sources.tables import BatchId


class ChangeEventMerge(Merge):
    """Appends each change event once both its header and its position have arrived, in either order.

    Changes with an unparseable timestamp go to ``quarantine`` instead.
    """

    name = "order_change_events"
    delivered = ("change_header", "change_position")
    fixed = ("transport_orders",)
    prepared = {"fleet_orders": FLEET_ORDERS}

    @property
    def quarantine(self) -> AppendOnlyTable:
        return self.journal("quarantine", "change_number")

    def merge(self, batch: BatchId, batch_model: FreightModel) -> None:
        history = self.journal("history", "change_number")
        events = self.journal("events", "change_number")
        if history.table.has_applied(batch):
            return
        headers = batch_model.sources["change_header"]
        orders = self.lookup("fleet_orders").blocks_of(
            changes.get_order_change_headers(headers), "object_id"
        )
        order_headers = changes.join_order_change_headers(orders, headers)
        positions = changes.filter_tracked_positions(
            batch_model.sources["change_position"]
        )
        pending = history.receive(
            order_headers.unionByName(positions, allowMissingColumns=True)
        )

        # An event joins one distinct header to one distinct position, so it is new if and only if either side is new.
        flagged_df = history.with_novelty(pending)
        is_header = F.isnotnull("order_id")
        new_changes = changes.join_change_positions(
            flagged_df.filter(is_header).select(
                *order_headers.columns, F.col("is_new").alias("is_new_save")
            ),
            flagged_df.filter(~is_header).select(*positions.columns, "is_new"),
        ).filter(F.col("is_new_save") | F.col("is_new"))

        for target, filter_changes in (
            (events, changes.timed_changes),
            (self.quarantine, changes.unreadable_changes),
        ):
            target.append(target.stage(filter_changes(new_changes)), batch)
        history.append(pending.staged, batch)

    def read(self) -> DataFrame:
        return self.journal("events", "change_number").read()


class TakeoverMerge(HeaderMerge):
    """Maintains the orders taken over by the fleet from batches of change headers.

    A late-arriving change can insert, update or delete a takeover. Each batch is reduced to one row per order and second.
    """

    name = "fleet_takeovers"

    def history_rows(self, batch_model: FreightModel) -> DataFrame:
        return self.with_changes(batch_model).moments

    def derive(self, history: DataFrame) -> DataFrame:
        return self.model_from(moments=timeline.merge_carrier_events(history)).takeovers


class ChangeBurstMerge(Merge):
    """Maintains edit bursts from batches of change headers. A late-arriving edit can extend a burst or merge two.

    Individual edits are stored only for deduplication. Bursts are recomputed from half-hourly aggregates, so an
    order that an automated interface keeps editing does not make each batch more expensive than the last.
    """

    name = "change_bursts"
    delivered = ("change_header",)

    def table(self) -> IncrementalTable:
        derive = partial(edit_bursts, params=self.model.params)
        digits = self.model.params.key_block_digits
        return IncrementalTable(
            self.spark, self.path(self.name), F.col("object_id"), derive, digits=digits
        )

    def merge(self, batch: BatchId, batch_model: FreightModel) -> None:
        edits = self.journal("edits", "change_number")
        if edits.table.has_applied(batch):
            return
        pending = edits.receive(
            extract_order_edits(batch_model.sources["change_header"])
        )
        new_edits = pending.rows.join(
            pending.earlier, pending.rows.columns, "left_anti"
        )
        self.table().merge(aggregate_edits_by_slot(new_edits, self.model.params), batch)
        edits.append(pending.staged, batch)

    def read(self) -> DataFrame:
        return self.table().read()
