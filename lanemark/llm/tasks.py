"""Helpers for running Python text transforms in Spark tasks, on Arrow batches of a few megabytes."""

from __future__ import annotations

import io
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import lanemark
from lanemark.llm.arrays import lengths_to_offsets, run_offsets
from lanemark.sources.files import Folder
from lanemark.sources.scratch import new_scratch_path

SLICE_BYTES = 4 << 20

# Columns keyed by name. Values can be anything convertible to an Arrow array.
Columns = Mapping[str, object] | pa.RecordBatch
ColumnTransform = Callable[[pa.Array], Columns]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 32
_RESULT_COLUMN = "_lanemark_result"
_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def sanitize_text(column: str = "text") -> Column:
    """Make a text column safe for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size, unless the session already sets a limit.

    With Spark's default, a batch of long texts can be many times the slice size, and the JVM and the Python worker
    each buffer several batches.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2 * SLICE_BYTES)
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(lanemark.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        folder = Folder(spark, new_scratch_path(spark, "code"))
        folder.write_bytes("lanemark-tasks.zip", buffer.getvalue())
        sc.addPyFile(f"{folder.uri}/lanemark-tasks.zip")
        _shipped_app_ids.add(sc.applicationId)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def iter_slices(column: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``slice_size`` bytes or list elements. A row is never split, regardless of its size."""
    is_list = pa.types.is_list(column.type) or pa.types.is_large_list(column.type)
    lengths = (
        (pc.list_value_length if is_list else pc.binary_length)(column)
        .fill_null(0)
        .to_numpy()
    )
    offsets = lengths_to_offsets(lengths + _ROW_BYTES)
    balanced_size = offsets[-1] // max(round(offsets[-1] / slice_size), 1) + 1
    for start, end in pairwise(run_offsets(offsets[:-1] // balanced_size).tolist()):
        yield slice(start, end)


def iter_with_memory_release(batches: Iterable) -> Iterator:
    """Yield ``batches``, releasing unused Arrow memory before and after because workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    yield from batches
    pa.default_memory_pool().release_unused()


def map_slices(
    df: DataFrame,
    sizing_col: str,
    transform: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each slice of ``df``, sizing slices by the length of the values in ``sizing_col``."""
    schema = arrow_schema(ddl)

    def transform_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_with_memory_release(batches):
            for row_slice in iter_slices(batch[sizing_col], slice_size):
                yield to_batch(transform(batch[row_slice]), schema)

    prepare_session(df.sparkSession)
    return df.mapInArrow(transform_slices, ddl)


def map_groups(
    df: DataFrame, key: str, transform: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Group ``df`` by ``key`` and apply ``transform`` to each group. The caller must keep group sizes bounded."""
    schema = arrow_schema(ddl)

    def transform_group(group: pa.Table) -> pa.Table:
        return pa.table(to_batch(transform(group), schema))

    prepare_session(df.sparkSession)
    return df.groupBy(key).applyInArrow(transform_group, ddl)


def annotate(
    df: DataFrame,
    input_col: Column,
    transform_factory: Callable[[], ColumnTransform],
    ddl: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns defined in ``ddl``, computed from ``input_col``, replacing any with the same name.

    Each task calls ``transform_factory`` once and applies the returned function to each slice. Only ``input_col`` is
    serialized to Python, so the other columns can be of any type.
    """
    schema = arrow_schema(ddl)

    def transform_slices(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for column in iter_with_memory_release(columns):
            transform = transform or transform_factory()
            for row_slice in iter_slices(column, slice_size):
                yield to_batch(transform(column[row_slice]), schema).to_struct_array()

    prepare_session(df.sparkSession)
    # Marked nondeterministic only to stop the optimizer from inlining the UDF into a later filter and running it twice.
    transform_udf = F.arrow_udf(
        transform_slices, StructType.fromDDL(ddl)
    ).asNondeterministic()
    output_cols = {name: F.col(_RESULT_COLUMN)[name] for name in schema.names}
    return (
        df.withColumn(_RESULT_COLUMN, transform_udf(input_col))
        .withColumns(output_cols)
        .drop(_RESULT_COLUMN)
    )
