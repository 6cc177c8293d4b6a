"""Versioned tables with staged writes and atomic publishing.

Spark's overwrite mode deletes the old files before the new ones are complete. Here every write goes to a new folder,
``<table>/data/write_id=<id>/``, and a numbered manifest under ``<table>/versions/`` lists the folders that make up
the table. A job that fails at any point leaves the previous version readable. Nothing is deleted unless
:func:`expire_own_writes` is called, and a table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanemark.sources import csv
from lanemark.sources.files import Folder

# Data folders written and published by this process that still exist, keyed by table path.
_own_writes: dict[str, set[str]] = {}


class BatchId(NamedTuple):
    """Identifies an input batch so it is applied exactly once. A stream uses one name with increasing numbers."""

    name: str
    number: int = 0


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: a set of data folders and their schema. Version number 0 marks staged, unpublished data.

    ``label`` is a writer-defined description of the version. Later versions inherit it unless they set their own.
    """

    schema: dict
    folders: list[str]
    number: int = 0
    batches: dict[str, int] = field(default_factory=dict)
    label: str | None = None

    @property
    def partitions(self) -> list[str]:
        """The partition of each folder, such as ``ship_month=2026-01``."""
        return [_parse_partition(folder) for folder in self.folders]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _get_version_path(number: int) -> str:
    return f"versions/{number:010d}.json"


class Table:
    """A versioned table stored at ``path``, optionally partitioned by one column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: Literal["parquet", "csv"] = "parquet",
    ):
        self.spark = spark
        self.partition_by = partition_by
        self.file_format = file_format
        self._folder = Folder(spark, path)
        self._data = f"{self._folder.path}/data"
        self._staged_writes: set[str] = set()

    def current(self) -> TableVersion | None:
        """Return the latest published version, if any. Numbers are contiguous, so exponential search avoids a listing."""
        number, step = 0, 1
        while step:
            if self._folder.exists(_get_version_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return self._version(number) if number else None

    def _version(self, number: int) -> TableVersion:
        return TableVersion(
            **json.loads(self._folder.read_text(_get_version_path(number)))
        )

    def has_applied(self, batch: BatchId) -> bool:
        current = self.current()
        return (
            current is not None and current.batches.get(batch.name, -1) >= batch.number
        )

    def read(
        self,
        version: TableVersion | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the current or a given version, optionally restricted to ``partitions``."""
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(
                f"no table has been published in {self._folder.path}"
            )
        schema = StructType.fromJson(version.schema)
        paths = self.paths(version, partitions)
        if not paths:
            return create_empty_df(self.spark, schema)
        options = csv.READ_OPTIONS if self.file_format == "csv" else {}
        df = self.spark.read.load(
            paths, self.file_format, schema, basePath=self._data, **options
        )
        return df.select(*schema.names)

    def paths(
        self, version: TableVersion, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the paths of a version's data folders, for tools that read the files directly."""
        selected = (
            folder
            for folder in version.folders
            if partitions is None or _parse_partition(folder) in partitions
        )
        return [f"{self._data}/{folder}" for folder in selected]

    def stage(self, rows: DataFrame) -> TableVersion:
        """Write rows without making them visible to readers. The staged version can be read, validated and published."""
        write_id = f"write_id={uuid.uuid4()}"
        self._staged_writes.add(write_id)
        options = csv.WRITE_OPTIONS if self.file_format == "csv" else {}
        if self.partition_by is None:
            rows.write.save(f"{self._data}/{write_id}", self.file_format, **options)
            return TableVersion(rows.schema.jsonValue(), [write_id])
        # Rebalancing gives small partitions one file each and spreads large ones over many tasks.
        writer = rows.hint("rebalance", self.partition_by).write
        writer.save(
            f"{self._data}/{write_id}",
            self.file_format,
            partitionBy=self.partition_by,
            **options,
        )
        return TableVersion(rows.schema.jsonValue(), self._partition_folders(write_id))

    def publish(
        self,
        staged: TableVersion,
        batch: BatchId | None = None,
        replacing: Collection[str] | None = None,
    ) -> None:
        """Atomically make staged rows visible and record ``batch`` as applied.

        The rows overwrite the partitions in ``replacing``; pass an empty collection to append. By default they
        overwrite the whole table, which also clears the record of previously applied batches.
        """
        previous = self.current() or TableVersion(staged.schema, [])
        folders = staged.folders
        batches = {batch.name: batch.number} if batch else {}
        if replacing is not None:
            folders = [
                folder
                for folder in previous.folders
                if _parse_partition(folder) not in replacing
            ] + folders
            batches = previous.batches | batches
        new_version = TableVersion(
            staged.schema,
            folders,
            previous.number + 1,
            batches,
            staged.label or previous.label,
        )
        temp_path = f"versions/pending-{uuid.uuid4()}"
        self._folder.write_text(temp_path, json.dumps(asdict(new_version)))
        self._folder.rename(temp_path, _get_version_path(new_version.number))
        own_folders = (
            folder
            for folder in staged.folders
            if _parse_write_id(folder) in self._staged_writes
        )
        _own_writes.setdefault(self._folder.path, set()).update(own_folders)

    def replace(
        self,
        rows: DataFrame,
        batch: BatchId | None = None,
        check: Callable[[DataFrame], object] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored data. Nothing is published if ``check`` raises."""
        staged = self.stage(rows)
        staged_df = self.read(staged)
        if check:
            check(staged_df)
        self.publish(staged, batch)
        return staged_df

    def unused_paths(self, keep_versions: int = 1) -> list[str]:
        """List the write and partition folders not referenced by any of the last ``keep_versions`` versions."""
        used_folders = self._used_folders(keep_versions)
        partitioned_writes = set(map(_parse_write_id, used_folders)) - used_folders
        folders = [
            folder
            for write_id in (
                self._folder.names_in("data") if self._folder.exists("data") else []
            )
            for folder in (
                self._partition_folders(write_id)
                if write_id in partitioned_writes
                else [write_id]
            )
        ]
        return [
            f"{self._data}/{folder}" for folder in folders if folder not in used_folders
        ]

    def _partition_folders(self, write_id: str) -> list[str]:
        return [
            f"{write_id}/{name}"
            for name in self._folder.names_in(f"data/{write_id}")
            if "=" in name
        ]

    def _used_folders(self, keep_versions: int) -> set[str]:
        if keep_versions < 1:
            raise ValueError("at least the current version must be kept")
        latest_number = current.number if (current := self.current()) else 0
        retained_versions = map(
            self._version,
            range(max(latest_number - keep_versions, 0) + 1, latest_number + 1),
        )
        return {folder for version in retained_versions for folder in version.folders}

    def expire(self, keep_versions: int) -> None:
        """Delete folders written by this process that none of the last ``keep_versions`` versions references."""
        own_folders = _own_writes.get(self._folder.path, set())
        superseded = own_folders - self._used_folders(keep_versions)
        own_folders -= superseded
        for folder in superseded | (
            set(map(_parse_write_id, superseded))
            - set(map(_parse_write_id, own_folders))
        ):
            self._folder.remove(f"data/{folder}")


def expire_own_writes(spark: SparkSession, folder: str, keep_versions: int) -> None:
    """Apply :meth:`Table.expire` to all tables under ``folder``.

    Data written by earlier runs is never deleted; :meth:`Table.unused_paths` lists it for the storage owner to clean up.
    """
    for path in [path for path in list(_own_writes) if path.startswith(f"{folder}/")]:
        Table(spark, path).expire(keep_versions)
