"""A corpus stored as compressed blocks of rows, for jobs that make several passes over the text.

These jobs look up far more keys than there are documents: one per n-gram, or one every few bytes. Each block emits
its distinct keys once, in packed arrays, and the lookup results are cogrouped with it by block id. Text is only
shuffled in compressed form, and no step relies on document ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.llm.tasks import (
    SLICE_BYTES,
    Columns,
    arrow_schema,
    map_slices,
    iter_with_memory_release,
    to_batch,
)
from lanemark.sources.scratch import Workspace

_BLOCK_SCHEMA = "block long, text_bytes long, content binary"


@dataclass(frozen=True)
class BlockStore:
    """Materialized blocks. Each row has a unique id in column ``row``; a block's id is that of its first row."""

    stored: DataFrame

    @classmethod
    def store(
        cls, rows: DataFrame, workspace: Workspace, block_bytes: int = SLICE_BYTES
    ) -> BlockStore:
        """Pack ``rows`` into blocks of about ``block_bytes`` of ``text`` each, without a shuffle."""
        indexed_df = rows.withColumn("row", F.monotonically_increasing_id())
        return cls(
            workspace.store(
                map_slices(
                    indexed_df, "text", _serialize_block, _BLOCK_SCHEMA, block_bytes
                )
            )
        )

    def text_bytes(self) -> int:
        return self.stored.agg(F.sum("text_bytes")).first()[0] or 0

    def map(self, func: Callable[[pa.RecordBatch], Columns], ddl: str) -> DataFrame:
        """Apply ``func`` to each block and return the output as a DataFrame with schema ``ddl``."""
        schema = arrow_schema(ddl)

        def map_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_with_memory_release(batches):
                for content in batch["content"]:
                    yield to_batch(func(_deserialize_block(content)), schema)

        return self.stored.select("content").mapInArrow(map_partition, ddl)

    def map_with(
        self,
        lookup_df: DataFrame,
        func: Callable[[pa.RecordBatch, pa.Table], Columns],
        ddl: str,
    ) -> DataFrame:
        """Cogroup with ``lookup_df`` on ``block`` and apply ``func`` to each block and its matching rows, if any."""
        schema = arrow_schema(ddl)

        def map_cogroup(block: pa.Table, lookup_rows: pa.Table) -> pa.Table:
            return pa.table(
                to_batch(
                    func(_deserialize_block(block["content"][0]), lookup_rows), schema
                )
            )

        return (
            self.stored.groupBy("block")
            .cogroup(lookup_df.groupBy("block"))
            .applyInArrow(map_cogroup, ddl)
        )

    def edited(
        self,
        lookup_df: DataFrame,
        func: Callable[..., pa.RecordBatch],
        workspace: Workspace,
    ) -> BlockStore:
        """Apply ``func`` to each block and its lookup rows, and store the result. ``func`` must not change ``row``."""
        return BlockStore(
            workspace.store(
                self.map_with(
                    lookup_df,
                    lambda *args: _serialize_block(func(*args)),
                    _BLOCK_SCHEMA,
                )
            )
        )


def block_number(block: pa.RecordBatch) -> int:
    return block["row"][0].as_py()


def _serialize_block(rows: pa.RecordBatch) -> Columns:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    text_bytes = pc.sum(pc.binary_length(rows["text"]), min_count=0).as_py()
    return {
        "block": [block_number(rows)],
        "text_bytes": [text_bytes],
        "content": [sink.getvalue().to_pybytes()],
    }


def _deserialize_block(content: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        content.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
