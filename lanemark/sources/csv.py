"""CSV I/O in the dialect used by the reporting tools: UTF-8, a header row, and quotes escaped by doubling."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanemark.sources.scratch import materialize

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = _DIALECT
# Values may contain newlines, and the header must match the schema's column names and order.
READ_OPTIONS = _DIALECT | {
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

_CORRUPT_RECORD_COLUMN = "_malformed_record"


class CsvReadResult(NamedTuple):
    rows: DataFrame
    malformed: DataFrame


def read_csv(
    spark: SparkSession, path: str, schema: str, optional: Collection[str] = ()
) -> CsvReadResult:
    """Read CSV files with an explicit schema, returning malformed records separately as ``(file, record)``.

    Any ``optional`` columns missing from the header are filled with nulls.

    A byte order mark is skipped and empty strings become null. In files with CRLF line endings, Spark's parser also
    normalizes CRLF to LF inside values.
    """
    target_schema = StructType.fromDDL(schema)
    missing_columns = set(optional) - set(
        spark.read.options(**READ_OPTIONS).csv(path).columns if optional else ()
    )
    read_schema = StructType(
        [field for field in target_schema if field.name not in missing_columns]
    )
    reader = spark.read.schema(
        read_schema.add(_CORRUPT_RECORD_COLUMN, "string")
    ).options(**READ_OPTIONS)
    records = reader.csv(
        path, mode="PERMISSIVE", columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    # With column pruning, Spark validates only the columns a query uses, so materialize all of them before selecting.
    records = materialize(records.withColumn("_file", F.col("_metadata.file_path")))
    return CsvReadResult(
        rows=records.filter(F.isnull(_CORRUPT_RECORD_COLUMN)).to(target_schema),
        malformed=records.filter(F.isnotnull(_CORRUPT_RECORD_COLUMN)).select(
            F.col("_file").alias("file"), F.col(_CORRUPT_RECORD_COLUMN).alias("record")
        ),
    )
