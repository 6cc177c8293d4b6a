"""The token file format: token ids bit-packed at a fixed width, in independently readable blocks.

All numbers are little-endian. A file contains, in order:

* the blocks, each with ``block_ids`` token ids (the last holds the remainder), least significant bit first;
* the byte offset of each block, followed by the end offset of the last block (int64);
* the token offset of each document, followed by the total token count (int64);
* the document ids (int64), followed by their validity flags (one byte each, zero for a null id);
* the trailer: the block and document counts (int64), ``bits`` and ``block_ids`` (int32), and the magic bytes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

from lanemark.llm.arrays import lengths_to_offsets, run_offsets, sliding_uint64

MAGIC = b"LMTOKEN1"
BLOCK_IDS = 4096

_TRAILER = struct.Struct("<qqii8s")


def bits_per_token(vocabulary_size: int) -> int:
    return max((vocabulary_size - 1).bit_length(), 1)


def pack(ids: np.ndarray, bits: int) -> np.ndarray:
    if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << bits:
        raise ValueError(f"an id does not fit into {bits} bits")
    all_bits = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(all_bits[:, :bits], bitorder="little")


def unpack(packed: np.ndarray, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack the token ids at positions ``[start, stop)``."""
    bit_offsets = np.arange(start * bits, stop * bits, bits)
    words = sliding_uint64(packed)[bit_offsets >> 3] >> (bit_offsets & 7).view(
        np.uint64
    )
    return words.astype(np.uint32) & np.uint32((1 << bits) - 1)


class TokenBatch(NamedTuple):
    """A batch of consecutive documents. Document ``i`` has the tokens ``ids[offsets[i]:offsets[i + 1]]``."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def write_token_file(
    stream: BinaryIO,
    batches: Iterable[TokenBatch],
    bits: int,
    block_ids: int = BLOCK_IDS,
) -> tuple[int, int]:
    """Stream the batches to a token file and return the document and token counts."""
    if block_ids % 8:
        raise ValueError(
            "block_ids must be a multiple of 8, so that blocks end on a byte"
        )
    doc_ids = [pa.array([], pa.int64())]
    lengths = [np.zeros(0, np.int64)]
    block_sizes = []
    pending_ids = np.zeros(0, np.int32)
    for batch in batches:
        doc_ids.append(batch.doc_ids)
        lengths.append(np.diff(batch.offsets))
        ids = np.append(pending_ids, batch.ids)
        *full_blocks, pending_ids = np.split(
            ids, range(block_ids, len(ids) + 1, block_ids)
        )
        block_sizes += [stream.write(pack(block, bits)) for block in full_blocks]
    block_sizes.append(stream.write(pack(pending_ids, bits)))
    doc_ids = pa.concat_arrays(doc_ids)
    offsets = lengths_to_offsets(np.concatenate(lengths))
    for section in (
        lengths_to_offsets(block_sizes),
        offsets,
        doc_ids.fill_null(0).to_numpy(),
    ):
        stream.write(section.astype("<i8").tobytes())
    stream.write(doc_ids.is_valid().to_numpy(zero_copy_only=False).tobytes())
    stream.write(_TRAILER.pack(len(block_sizes), len(doc_ids), bits, block_ids, MAGIC))
    return len(doc_ids), int(offsets[-1])


class TokenFile:
    """Random-access reader for a token file. Loads the index on open and reads blocks on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        size = stream.seek(0, 2)
        trailer = self._read(max(size - _TRAILER.size, 0), size)
        if not trailer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        num_blocks, num_docs, self.bits, self._block_ids, _ = _TRAILER.unpack(trailer)
        num_entries = num_blocks + 2 * num_docs + 2
        index = self._read(size - _TRAILER.size - 8 * num_entries - num_docs, size)
        sections = np.split(
            np.frombuffer(index, "<i8", num_entries),
            [num_blocks + 1, num_blocks + num_docs + 2],
        )
        self._block_offsets, self.offsets, doc_ids = sections
        self.doc_ids = pa.array(
            doc_ids, mask=~np.frombuffer(index, bool, num_docs, 8 * num_entries)
        )

    def _read(self, start: int, stop: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(stop - start)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``, ignoring document boundaries."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(f"the file has {self.offsets[-1]} ids")
        start_block = start // self._block_ids
        end_block = -(-stop // self._block_ids)
        packed = np.frombuffer(
            self._read(
                self._block_offsets[start_block], self._block_offsets[end_block]
            ),
            np.uint8,
        )
        return unpack(
            packed,
            self.bits,
            start - start_block * self._block_ids,
            stop - start_block * self._block_ids,
        )

    def document(self, doc_index: int) -> np.ndarray:
        return self.ids(self.offsets[doc_index], self.offsets[doc_index + 1])

    def batches(self, tokens_per_batch: int = 1 << 18) -> Iterator[TokenBatch]:
        for start_doc, end_doc in pairwise(
            run_offsets(self.offsets[:-1] // tokens_per_batch)
        ):
            offsets = self.offsets[start_doc : end_doc + 1]
            yield TokenBatch(
                self.doc_ids[start_doc:end_doc],
                self.ids(offsets[0], offsets[-1]),
                offsets - offsets[0],
            )
