"""Count 64-bit hashes across a corpus and return to each block the global counts of its hashes.

Hashes are counted in *buckets* of bounded size, whose number grows with the corpus. If every block wrote to every
bucket, a large corpus would end up with one hash per message, and a hot hash with one entry per block in its bucket.
Requests are therefore routed through a butterfly network of *counters*: each aggregates its incoming requests, forwards
them to at most ``fan_out`` counters on the next level, and relays the responses back. One level handles roughly ten
gigabytes of text, two handle ten terabytes, and three handle ten petabytes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from lanemark.llm.arrays import binary_array, flatten_bytes, run_offsets
from lanemark.llm.blocks import BlockStore, block_number
from lanemark.llm.tasks import Columns, arrow_schema, map_groups, to_batch
from lanemark.sources.scratch import Workspace

_RESPONSE_SCHEMA = "asker long, counter long, counts binary"
_REQUEST_SCHEMA = f"{_RESPONSE_SCHEMA}, keys binary"
_MAX_COUNT = np.iinfo(np.int32).max


@dataclass(frozen=True)
class DistributedHashCounter:
    """Counts hashes by *key*, which consists of one of ``radix ** levels`` buckets plus 32 additional bits.

    About one hash in two thousand has a key collision, regardless of corpus size. Counts can therefore be overestimated
    but never underestimated, and every block gets the same count for the same hash.
    """

    radix: int
    levels: int

    @classmethod
    def sized_for(
        cls, expected_hashes: int, keys_per_bucket: int = 2_000_000, fan_out: int = 1024
    ) -> DistributedHashCounter:
        num_buckets = expected_hashes // keys_per_bucket + 1
        levels = next(levels for levels in count(1) if fan_out**levels >= num_buckets)
        return cls(ceil(num_buckets ** (1 / levels)), levels)

    def take(
        self,
        blocks: BlockStore,
        extract_hashes: Callable[[pa.RecordBatch], np.ndarray],
        work: Workspace,
    ) -> DataFrame:
        """Count the hashes and return materialized responses for :meth:`BlockStore.map_with`.

        Responses omit the keys and contain only the counts, in each block's request order.
        """
        span = self.radix ** (self.levels - 1)

        def build_requests(block: pa.RecordBatch) -> Columns:
            block_id = block_number(block)
            keys, counts = np.unique(
                self._keys(extract_hashes(block)), return_counts=True
            )
            return _partition_requests(
                block_id, xxh3_64_intdigest(block_id.to_bytes(8)), keys, counts, span
            )

        return self._answer(
            blocks.map(build_requests, _REQUEST_SCHEMA), span, work
        ).withColumnRenamed("asker", "block")

    def counts(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return the global count of each of the ``hashes`` a block requested, given its ``responses``."""
        return _counts_in_request_order(responses)[
            np.unique(self._keys(hashes), return_inverse=True)[1]
        ]

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.radix**self.levels << 32)).view(np.int64)

    def _answer(self, requests: DataFrame, span: int, work: Workspace) -> DataFrame:
        """Resolve requests on a level where each group of ``span`` counters shares ``span`` buckets (1 on the last)."""
        if span == 1:
            return work.store(
                map_groups(
                    requests,
                    "counter",
                    lambda counter_requests: _build_responses(counter_requests, span),
                    _RESPONSE_SCHEMA,
                )
            )
        next_span = span // self.radix
        schema = arrow_schema(_RESPONSE_SCHEMA)

        def forward_requests(counter_requests: pa.Table) -> Columns:
            counter_id, (keys, counts, _) = counter_requests["counter"][
                0
            ].as_py(), _sum_counts_by_key(counter_requests, span)
            return _partition_requests(counter_id, counter_id, keys, counts, next_span)

        def relay_responses(
            counter_requests: pa.Table, responses: pa.Table
        ) -> pa.Table:
            return pa.table(
                to_batch(
                    _build_responses(
                        counter_requests, span, _counts_in_request_order(responses)
                    ),
                    schema,
                )
            )

        requests = work.store(requests)
        responses = self._answer(
            map_groups(requests, "counter", forward_requests, _REQUEST_SCHEMA),
            next_span,
            work,
        )
        cogrouped = requests.groupBy("counter").cogroup(responses.groupBy("asker"))
        return work.store(cogrouped.applyInArrow(relay_responses, _RESPONSE_SCHEMA))


def _key_dtype(span: int) -> np.dtype:
    """Return the serialized key dtype. Last-level counters identify the bucket, so only the low 32 bits are shuffled."""
    return np.dtype("<u4" if span == 1 else "<i8")


def _partition_requests(
    requester_id: int, salt: int, keys: np.ndarray, counts: np.ndarray, span: int
) -> Columns:
    """Partition sorted keys by counter. The bucket selects a range of counters, and the requester's salt selects one."""
    counter_ids = (keys >> 32) // span * span + salt % span
    offsets = run_offsets(counter_ids)
    dtype = _key_dtype(span)
    return {
        "asker": np.full(len(offsets) - 1, requester_id),
        "counter": counter_ids[offsets[:-1]],
        "keys": binary_array(keys.astype(dtype), dtype.itemsize * offsets),
        "counts": _compress_counts(counts, offsets),
    }


def _sum_counts_by_key(
    requests: pa.Table, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a counter's distinct keys, their summed counts, and each requested key's index among the distinct keys."""
    keys, inverse_indices = np.unique(
        flatten_bytes(requests["keys"])[0].view(_key_dtype(span)), return_inverse=True
    )
    return (
        keys,
        np.bincount(inverse_indices, _decompress_counts(requests["counts"])),
        inverse_indices,
    )


def _build_responses(
    requests: pa.Table, span: int, totals: np.ndarray | None = None
) -> Columns:
    """Build a response per request from the next level's ``totals`` or, on the last level, the counter's own sums."""
    _, sums, inverse_indices = _sum_counts_by_key(requests, span)
    offsets = flatten_bytes(requests["keys"])[1] // _key_dtype(span).itemsize
    counts = _compress_counts(
        (sums if totals is None else totals)[inverse_indices], offsets
    )
    return {
        "asker": requests["asker"].to_numpy(),
        "counter": requests["counter"].to_numpy(),
        "counts": counts,
    }


def _counts_in_request_order(responses: pa.Table) -> np.ndarray:
    return _decompress_counts(responses.sort_by("counter")["counts"])


def _compress_counts(counts: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Byte-shuffle and compress counts. Nearly all are small, so they compress to a few bits each."""
    count_bytes = (
        np.minimum(counts, _MAX_COUNT).astype("<i4").view(np.uint8).reshape(-1, 4)
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        compress(count_bytes[start:end].T.tobytes()) for start, end in pairwise(offsets)
    ]


def _decompress_counts(compressed: pa.ChunkedArray) -> np.ndarray:
    buffers = map(zstandard.ZstdDecompressor().decompress, compressed.to_numpy())
    return np.frombuffer(
        b"".join(
            np.frombuffer(buffer, np.uint8).reshape(4, -1).T.tobytes()
            for buffer in buffers
        ),
        "<i4",
    )
