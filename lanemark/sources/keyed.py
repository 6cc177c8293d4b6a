"""Published tables that are updated incrementally instead of being rebuilt."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanemark.operators.joins import skew_join
from lanemark.sources.files import Folder
from lanemark.sources.scratch import new_scratch_path
from lanemark.sources.tables import BatchId, Table, TableVersion

BLOCK_DIGITS = 6

_MERGE_KEY_COLUMN = "_merge_key"
_COPY_COUNT_COLUMN = "_merge_copies"
_BLOCK_COLUMN = "key_block"
_NUM_BLOCKS = 4096
_MAX_FOLDERS_PER_PARTITION = 16


def key_block(key: Column, digits: int) -> Column:
    """Hash a key into one of a fixed number of blocks, ignoring its last ``digits`` characters.

    Order numbers and keys are sequential and a batch mostly contains recent ones, so it touches few blocks.
    Hashing the full key would spread even a small batch across all of them.
    """
    key_str = key.cast("string")
    return F.pmod(
        F.hash(F.left(key_str, F.length(key_str) - digits)), F.lit(_NUM_BLOCKS)
    )


class KeyedTable:
    """A table that stores all rows with the same key in one partition.

    ``partition_by`` must be determined by the key. If omitted, the table is partitioned by :func:`key_block`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Column,
        partition_by: str | None = None,
        digits: int = BLOCK_DIGITS,
    ):
        self.key = key
        self.table = Table(spark, path, partition_by or _BLOCK_COLUMN)
        self._digits = digits
        self._block = {} if partition_by else {_BLOCK_COLUMN: key_block(key, digits)}

    def read(
        self,
        version: TableVersion | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        return self.table.read(version, partitions).drop(_BLOCK_COLUMN)

    def stage(self, df: DataFrame) -> TableVersion:
        return self.table.stage(df.withColumns(self._block))

    def by_key(self, df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        """Return the rows of ``df`` whose key is (``left_semi``) or is not (``left_anti``) in ``other_df``."""
        keys = other_df.select(self.key.alias(_MERGE_KEY_COLUMN)).distinct()
        return skew_join(
            df.withColumn(_MERGE_KEY_COLUMN, self.key), keys, _MERGE_KEY_COLUMN, how
        ).drop(_MERGE_KEY_COLUMN)


class LookupTable(KeyedTable):
    """A write-once keyed table that lets each batch read only the blocks containing its keys."""

    def build(self, build_df: Callable[[], DataFrame]) -> None:
        if self.table.current() is None:
            self.table.publish(self.stage(build_df()))

    def blocks_of(self, df: DataFrame, key: str) -> DataFrame:
        """Read the blocks that column ``key`` of ``df`` hashes to. The fixed block count bounds the collect."""
        version = self.table.current()
        if len(version.folders) <= 1:
            return self.read(version)
        blocks = df.select(key_block(F.col(key), self._digits)).distinct().collect()
        return self.read(version, {f"{_BLOCK_COLUMN}={block}" for (block,) in blocks})


class PendingAppend(NamedTuple):
    """A batch's staged, unpublished ``rows`` and the existing rows in the same partitions (``earlier``)."""

    staged: TableVersion
    rows: DataFrame
    earlier: DataFrame


class AppendOnlyTable(KeyedTable):
    """An append-only keyed table that applies each batch exactly once."""

    def receive(self, df: DataFrame) -> PendingAppend:
        staged = self.stage(df)
        current_version = self.table.current() or TableVersion(staged.schema, [])
        return PendingAppend(
            staged,
            self.read(staged),
            self.read(current_version, set(staged.partitions)),
        )

    def with_novelty(self, pending: PendingAppend) -> DataFrame:
        """Return the distinct rows for the batch's keys, flagging those not seen in earlier batches as ``is_new``."""
        existing_df = self.by_key(
            pending.earlier, pending.rows, "left_semi"
        ).withColumn("is_new", F.lit(False))
        combined_df = existing_df.unionByName(
            pending.rows.withColumn("is_new", F.lit(True))
        )
        return combined_df.groupBy(*pending.rows.columns).agg(
            F.bool_and("is_new").alias("is_new")
        )

    def append(self, staged: TableVersion, batch: BatchId) -> None:
        """Publish staged rows unless the batch was already applied, then compact partitions with too many folders."""
        if not self.table.has_applied(batch):
            self.table.publish(staged, batch, replacing=())
        folder_counts = Counter(self.table.current().partitions)
        if fragmented := {
            partition
            for partition, count in folder_counts.items()
            if count > _MAX_FOLDERS_PER_PARTITION
        }:
            self.table.publish(
                self.stage(self.read(partitions=fragmented)), replacing=fragmented
            )


class PendingMerge(NamedTuple):
    """A staged, unpublished merge: the batch's input and the rows that replace the ``outdated`` partitions."""

    arrived: TableVersion
    recomputed: TableVersion
    outdated: Collection[str] = ()


class IncrementalTable:
    """An incrementally maintained table whose rows for a key derive from all its input rows, in any arrival order.

    All input is stored in ``history``, which is partitioned like ``result``. Each batch is appended to it, and
    ``derive`` is rerun only for the keys in that batch. A result partition is rewritten only if one of its rows is
    inserted, updated or deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Column,
        derive: Callable[[DataFrame], DataFrame],
        partition_by: str | None = None,
        digits: int = BLOCK_DIGITS,
    ):
        self.history = AppendOnlyTable(
            spark, f"{folder}/history", key, partition_by, digits
        )
        self._table_in = partial(
            KeyedTable, spark, key=key, partition_by=partition_by, digits=digits
        )
        self.result = self._table_in(f"{folder}/result")
        self._spark = spark
        self._derive = derive

    def read(self) -> DataFrame:
        return self.result.read()

    def merge(self, df: DataFrame, batch: BatchId) -> None:
        """Apply a batch exactly once. Idempotent and safe to retry after a failure at any point."""
        if not self.history.table.has_applied(batch):
            self.publish(self.prepare(df), batch)

    def prepare(self, df: DataFrame) -> PendingMerge:
        """Compute and stage a merge without making it visible to readers."""
        pending = self.history.receive(df)
        affected_df = self.history.by_key(
            pending.earlier, pending.rows, "left_semi"
        ).unionByName(pending.rows)
        new_df = self._derive(affected_df)
        current_version = self.result.table.current()
        existing_partitions = set(pending.staged.partitions).intersection(
            current_version.partitions if current_version else ()
        )
        if not existing_partitions:
            return PendingMerge(pending.staged, self.result.stage(new_df))
        old_df = self.result.by_key(
            self.result.read(current_version, existing_partitions),
            pending.rows,
            "left_semi",
        )
        # Stage the diff with the result's partitioning to find out which partitions need rewriting.
        with Folder(
            self._spark, new_scratch_path(self._spark, "differences")
        ).created_for_a_while() as scratch:
            diff_table = self._table_in(scratch.path)
            staged_diff = diff_table.stage(_compute_diff(old_df, new_df))
            if not (changed_partitions := set(staged_diff.partitions)):
                return PendingMerge(
                    pending.staged, TableVersion(current_version.schema, [])
                )
            merged_df = _apply_diff(
                self.result.read(current_version, changed_partitions),
                diff_table.read(staged_diff),
            )
            return PendingMerge(
                pending.staged, self.result.stage(merged_df), changed_partitions
            )

    def publish(self, pending: PendingMerge, batch: BatchId) -> None:
        """Publish the result, then the history, so a restart in between recomputes the same result from the same input."""
        self.result.table.publish(pending.recomputed, batch, replacing=pending.outdated)
        self.history.append(pending.arrived, batch)


def _compute_diff(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows whose occurrence count differs between the two inputs, each with its count in ``new_df``."""
    combined_df = new_df.withColumn(_COPY_COUNT_COLUMN, F.lit(1)).unionByName(
        old_df.withColumn(_COPY_COUNT_COLUMN, F.lit(0))
    )
    new_count = F.sum(_COPY_COUNT_COLUMN)
    is_changed = 2 * F.sum(_COPY_COUNT_COLUMN) != F.count("*")
    return (
        combined_df.groupBy(*new_df.columns)
        .agg(F.when(is_changed, new_count).alias(_COPY_COUNT_COLUMN))
        .filter(F.isnotnull(_COPY_COUNT_COLUMN))
    )


def _apply_diff(df: DataFrame, diff_df: DataFrame) -> DataFrame:
    join_condition = [df[name].eqNullSafe(diff_df[name]) for name in df.columns]
    inserts_df = diff_df.withColumn(
        _COPY_COUNT_COLUMN,
        F.explode(F.array_repeat(F.lit(1), F.col(_COPY_COUNT_COLUMN).cast("int"))),
    )
    return df.join(diff_df, join_condition, "left_anti").unionByName(
        inserts_df.drop(_COPY_COUNT_COLUMN)
    )
