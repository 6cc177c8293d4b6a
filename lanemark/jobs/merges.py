"""Incrementally merge late-arriving data into stored results without a full recompute.

A merge ingests some source tables in batches and treats the others as static. Its *state* is the result plus the data
needed to update it, and is valid for one *fingerprint*: a hash of the parameters and the static table versions at the
time the merge is opened. Every ingested row is also kept in a raw log. When the fingerprint changes, for example with a
later as-of date or new orders, the merge rebuilds its state from that log first, so its result is never stale.
"""

from __future__ import annotations

import hashlib
import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from functools import partial, reduce
from typing import ClassVar, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanemark.params import Params
from lanemark.plans import changes, charges, rates
from lanemark.plans.model import FreightModel, Source
from lanemark.sources.keyed import (
    IncrementalTable,
    AppendOnlyTable,
    LookupTable,
    PendingMerge,
)
from lanemark.sources.schemas import SCHEMAS
from lanemark.sources.tables import BatchId, expire_own_writes, create_empty_df
from lanemark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Raw batches are stored in groups of this size; compaction only combines files within a group.
_BATCHES_PER_GROUP = 256


class StaticLookup(NamedTuple):
    """A lookup derived from the static tables, written once and split into blocks by the ``key`` column."""

    key: str
    rows: Callable[[FreightModel], DataFrame]
    digits: int | None = None


def multiplex_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union several tables or streams into one DataFrame with a struct column per input."""
    struct_dfs = (df.select(F.struct("*").alias(name)) for name, df in tables.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        struct_dfs,
    )


def demultiplex_tables(df: DataFrame, names: Iterable[str]) -> dict[str, DataFrame]:
    """Split the output of :func:`multiplex_tables` back into the named tables."""
    return {name: df.filter(F.isnotnull(name)).select(f"{name}.*") for name in names}


class Merge(ABC):
    """Base class for merging batches of the ``delivered`` source tables into a result stored in its own ``folder``.

    If ``keep_versions`` is set, files written by this process are deleted once unreferenced for that many versions.
    """

    # Name of the query whose result this merge maintains.
    name: ClassVar[str]
    delivered: ClassVar[tuple[str, ...]]
    fixed: ClassVar[tuple[str, ...]] = ()
    prepared: ClassVar[Mapping[str, StaticLookup]] = {}

    def __init__(
        self, model: FreightModel, folder: str, keep_versions: int | None = None
    ):
        self.spark = model.spark
        self.model = model
        self.folder = folder
        self.keep_versions = keep_versions
        self._received = AppendOnlyTable(
            self.spark, f"{folder}/received", F.col("group"), "group"
        )
        self._basis: str | None = None
        self._is_prepared = False

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source: Source,
        params: Params | None = None,
        target_dir: str | None = None,
        keep_versions: int | None = None,
    ) -> Self:
        """Open the merge at ``<target_dir>/live/<name>``, or a new one in shared scratch space if no target is set."""
        folder = Warehouse(spark, target_dir).path(f"live/{cls.name}")
        return cls(FreightModel.open(spark, source, params), folder, keep_versions)

    @abstractmethod
    def merge(self, batch: BatchId, batch_model: FreightModel) -> None:
        """Merge a batch into the state exactly once. Duplicates of rows from other batches have no effect."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last applied batch."""

    def apply(self, batch: BatchId, **batch_tables: DataFrame) -> None:
        """Merge DataFrames passed by table name. Replaying rows is idempotent, even under a different batch id."""
        multiplexed_df = multiplex_tables(self._all_tables(batch_tables))
        self.prepare()
        if self._received.table.has_applied(batch):
            return
        log_version = self._received.table.current()
        group = -(-log_version.number // _BATCHES_PER_GROUP) if log_version else 0
        staged = self._received.stage(multiplexed_df.withColumn("group", F.lit(group)))
        self.merge(batch, self._model_of(self._received.read(staged)))
        self._received.append(replace(staged, label=self._basis), batch)
        if self.keep_versions:
            expire_own_writes(self.spark, self.folder, self.keep_versions)

    def prepare(self) -> None:
        """Build the lookups for the current fingerprint, and replay the raw log if the last batch used another."""
        if self._is_prepared:
            return
        settings = f"{self.model.sources.version(self.fixed)} {self.model.params!r}"
        self._basis = fingerprint = hashlib.sha256(settings.encode()).hexdigest()[:16]
        for name, lookup_spec in self.prepared.items():
            self.lookup(name).build(partial(lookup_spec.rows, self.model))
        log_version = self._received.table.current()
        if log_version and log_version.label != fingerprint:
            log.info(
                "the parameters or fixed tables of %s have changed, so it is built again",
                self.name,
            )
            self.merge(
                BatchId("all received", log_version.number),
                self._model_of(self._received.read(log_version)),
            )
            self._received.table.publish(
                replace(log_version, folders=[], label=fingerprint), replacing=()
            )
        self._is_prepared = True

    def path(self, name: str) -> str:
        """Return a state table's path. A read-only merge sees the last complete state regardless of its parameters."""
        if self._basis:
            return f"{self.folder}/state/{self._basis}/{name}"
        if log_version := self._received.table.current():
            return f"{self.folder}/state/{log_version.label}/{name}"
        raise FileNotFoundError(f"no batch has been merged in {self.folder}")

    def lookup(self, name: str) -> LookupTable:
        key, _, digits = self.prepared[name]
        digits = self.model.params.key_block_digits if digits is None else digits
        return LookupTable(self.spark, self.path(name), F.col(key), digits=digits)

    def journal(self, name: str, key: str) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark,
            self.path(name),
            F.col(key),
            digits=self.model.params.key_block_digits,
        )

    def model_from(self, **steps: DataFrame) -> FreightModel:
        """Build a model from only the given steps, ignoring stored steps that cover all keys."""
        return FreightModel(self.model.sources, self.model.params, **steps)

    def _model_of(self, multiplexed_df: DataFrame) -> FreightModel:
        return self.model.reading(**demultiplex_tables(multiplexed_df, self.delivered))

    def _all_tables(
        self, batch_tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Conform each ``delivered`` table to its declared schema, using an empty DataFrame for missing tables."""
        if unexpected := batch_tables.keys() - set(self.delivered):
            raise ValueError(
                f"{type(self).__name__} takes {list(self.delivered)}, not {sorted(unexpected)}"
            )
        schemas = {name: StructType.fromDDL(SCHEMAS[name]) for name in self.delivered}
        empty = {
            name: create_empty_df(self.spark, schemas[name])
            for name in schemas.keys() - batch_tables.keys()
        }
        return {
            name: (empty | batch_tables)[name].select(schema.names).to(schema)
            for name, schema in schemas.items()
        }


class RecomputingMerge(Merge):
    """A merge that stores its input history by ``key`` and recomputes the result for affected keys."""

    key: ClassVar[tuple[str, ...]]
    partition_by: ClassVar[str | None] = None

    @abstractmethod
    def history_rows(self, batch_model: FreightModel) -> DataFrame:
        """Return the rows to append to the history for a batch."""

    @abstractmethod
    def derive(self, history: DataFrame) -> DataFrame:
        """Compute the result for the keys in ``history``, which holds all their rows and may contain duplicates."""

    def table(self) -> IncrementalTable:
        key = F.col(*self.key) if len(self.key) == 1 else F.struct(*self.key)
        digits = self.model.params.key_block_digits
        return IncrementalTable(
            self.spark,
            self.path(self.name),
            key,
            self.derive,
            self.partition_by,
            digits,
        )

    def merge(self, batch: BatchId, batch_model: FreightModel) -> None:
        self.table().merge(self.history_rows(batch_model), batch)

    def dry_run(self, **batch_tables: DataFrame) -> PendingMerge:
        """Compute and stage a merge without publishing it."""
        self.prepare()
        return self.table().prepare(
            self.history_rows(self.model.reading(**self._all_tables(batch_tables)))
        )

    def read(self) -> DataFrame:
        return self.table().read()


class ChargeMerge(RecomputingMerge):
    """A merge of charges that joins each one to its order in the ``shipments`` lookup before storing it."""

    delivered = ("freight_order_charges",)

    def history_rows(self, batch_model: FreightModel) -> DataFrame:
        shipments = self.lookup("shipments").blocks_of(
            batch_model.sources["freight_order_charges"], charges.ORDER_NUMBER_COLUMN
        )
        return charges.join_shipment_charges(shipments, batch_model.truckload_charges)


class LateChargeMerge(ChargeMerge):
    """Maintain benchmark rates from batches of charges.

    Only cells that receive a charge are recomputed, and only their ship month partitions are rewritten.
    """

    name = "benchmark_rates"
    fixed = ("transport_orders", "transport_order_change_log")
    prepared = {
        "shipments": StaticLookup(
            charges.ORDER_NUMBER_COLUMN, lambda model: model.classified_shipments
        )
    }
    key = rates.CELL_KEYS
    partition_by = "ship_month"

    def derive(self, history: DataFrame) -> DataFrame:
        return rates.benchmark_rates(
            charges.charges_to_bills(history.distinct()),
            self.model.params.with_order_lists,
        )


FLEET_ORDERS = StaticLookup(
    "order_key", lambda model: model.fleet_orders.select("order_key", "order_id")
)
POSITIONS = StaticLookup(
    "change_number",
    lambda model: changes.filter_tracked_positions(model.sources["change_position"]),
)


class HeaderMerge(RecomputingMerge):
    """A merge of change headers, keyed by order, that looks up their orders and positions in the static tables."""

    delivered = ("change_header",)
    fixed = ("transport_orders", "change_position")
    prepared = {"fleet_orders": FLEET_ORDERS, "positions": POSITIONS}
    key = ("order_id",)

    def with_changes(self, batch_model: FreightModel) -> FreightModel:
        """Return the model with the changes for this batch's headers. A late header adds only its block to the scan."""
        headers = batch_model.sources["change_header"]
        order_headers = changes.get_order_change_headers(headers)
        fleet_headers = changes.join_order_change_headers(
            self.lookup("fleet_orders").blocks_of(order_headers, "object_id"), headers
        )
        positions = self.lookup("positions").blocks_of(order_headers, "change_number")
        return batch_model.using(
            changes=changes.join_change_positions(fleet_headers, positions)
        )


class EarlierCostMerge(HeaderMerge):
    """Maintain earlier assigned costs from batches of change headers.

    A change can arrive out of order and alter an order's whole timeline, so each affected order is recomputed from
    its full change history.
    """

    name = "earlier_assigned_cost"
    fixed = (
        *HeaderMerge.fixed,
        *(name for name in SCHEMAS if name.startswith("tendering_")),
        "carrier_master",
    )
    prepared = {
        **HeaderMerge.prepared,
        "excluded_orders": StaticLookup(
            "order_id", lambda model: model.excluded_orders
        ),
    }

    def history_rows(self, batch_model: FreightModel) -> DataFrame:
        return self.with_changes(batch_model).timed_changes

    def derive(self, history: DataFrame) -> DataFrame:
        excluded = self.lookup("excluded_orders").blocks_of(history, "order_id")
        return self.model_from(
            timed_changes=history, excluded_orders=excluded
        ).earlier_costs
