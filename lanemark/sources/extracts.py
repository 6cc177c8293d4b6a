"""Raw source tables extracted from the freight system."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanemark.operators.checks import DataError
from lanemark.sources.schemas import SCHEMAS


class Extracts:
    """Source tables, read from ``<folder>/<name>.parquet`` using their declared schemas.

    Any table can be overridden with a DataFrame, such as a catalog table or a point-in-time snapshot.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        if unknown := tables.keys() - SCHEMAS.keys():
            raise ValueError(f"unknown source tables: {sorted(unknown)}")
        self.spark = spark
        self.folder = folder
        self._given = tables
        self._opened: dict[str, DataFrame] = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                self.path(name)
            )
        return self._opened[name]

    def path(self, name: str) -> str:
        if self.folder is None:
            raise ValueError(
                f"{name} was not handed in, and there is no folder to read it from"
            )
        return f"{self.folder}/{name}.parquet"

    def replacing(self, **tables: DataFrame) -> Extracts:
        """Return a copy with the given tables overridden."""
        return Extracts(self.spark, self.folder, **(self._given | tables))

    def check(self, names: Iterable[str] = SCHEMAS) -> None:
        """Raise :class:`DataError` if a declared column is missing or has the wrong type. Extra columns are allowed.

        Without this validation, reading with an explicit schema would silently turn a renamed column into nulls.
        """
        errors = []
        for name in names:
            df = (
                self._given[name]
                if name in self._given
                else self.spark.read.parquet(self.path(name))
            )
            actual_types = dict(df.dtypes)
            for field in StructType.fromDDL(SCHEMAS[name]):
                expected_type = field.dataType.simpleString()
                actual_type = actual_types.get(field.name, "absent")
                if actual_type != expected_type:
                    errors.append(
                        f"{name}.{field.name} should be {expected_type} but is {actual_type}"
                    )
        if errors:
            raise DataError("; ".join(errors))

    def fingerprint(self, names: Collection[str] = SCHEMAS) -> str:
        """Hash the tables' file metadata to detect added, removed or rewritten files. No file content is read."""
        if overridden := sorted(self._given.keys() & set(names)):
            raise ValueError(
                f"{overridden} were handed in, so changes cannot be seen; name the run instead"
            )
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return _compute_checksum(
            reader.load([self.path(name) for name in names]).drop("content")
        )

    def version(self, names: Collection[str]) -> str:
        """Like :meth:`fingerprint`, but overridden tables are hashed by content, which requires one scan each."""
        file_tables = [name for name in names if name not in self._given]
        checksums = [
            _compute_checksum(self._given[name])
            for name in names
            if name in self._given
        ]
        return " ".join(
            [self.fingerprint(file_tables), *checksums] if file_tables else checksums
        )


def _compute_checksum(df: DataFrame) -> str:
    return str(df.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0])
