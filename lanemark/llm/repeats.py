"""Exact substring deduplication with sharded suffix arrays.

A *window* is a substring of ``length`` bytes within a document. Its *anchor* is its minimizer: the minimum hash over
its substrings of a little over half that length. Identical windows always share an anchor, and adjacent windows usually
do. A *piece* is a run of consecutive windows with the same anchor. Sharding pieces by anchor therefore puts every
occurrence of a window in the corpus into the same suffix array, and pieces with a unique anchor can skip the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    combine_chunks,
    sliding_uint64,
)
from lanemark.llm.blocks import BlockStore, block_number
from lanemark.llm.census import DistributedHashCounter
from lanemark.llm.suffix_array import permuted_lcp_array, suffix_array
from lanemark.llm.tasks import SLICE_BYTES, Columns, doc_id, map_groups
from lanemark.operators.joins import skew_join
from lanemark.sources.scratch import Workspace, materialize, workspace

_NO_DOC_ID = np.iinfo(np.int64).max
_STRIDE = 1 << 16

# Each row holds a piece and its ``starts`` in the block or, if ``piece`` is null, the block's known duplicate spans.
_PIECE_SCHEMA = "block long, anchor long, is_crowded boolean, piece binary, doc_id long, starts array<int>, ends array<int>"
_SPAN_SCHEMA = "block long, starts array<int>, ends array<int>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, is_copy boolean, spans array<struct<start: long, end: long>>, kept binary"


def deduplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    *,
    shard_bytes: int = 2 << 20,
    crowded: int = 10_000,
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the UTF-8 text size ``n_bytes``, the maximal removed ``spans`` (byte
    offsets, end exclusive) and the ``kept`` bytes. A span may split a multi-byte character, so ``kept`` is binary.
    Substrings are matched against the original input and never cross document boundaries.

    Null text is treated as empty. Duplicates within a document, or between rows with the same id, are kept. Null ids
    sort last. Texts are processed in full regardless of length, and extra columns are ignored.

    The remaining arguments limit task memory and do not affect the result. Each suffix array covers about
    ``shard_bytes``. ``crowded`` is the skew threshold: if an anchor has more pieces than this, each of its windows is
    sharded by its own hash, so a very common phrase cannot overload a single shard.
    """
    if length < 1:
        raise ValueError("length must be positive")
    text = (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )
    with workspace(docs.sparkSession) as ws:
        blocks = _build_deduplicated_blocks(
            docs.select(doc_id(), text), length, block_bytes, ws
        )
        counter = DistributedHashCounter.sized_for(
            2 * blocks.text_bytes() // (length - _anchor_width(length) + 2)
        )
        anchor_counts = counter.take(
            blocks,
            lambda block: _split_into_pieces(
                *flatten_bytes(block["text"]), length
            ).anchors,
            ws,
        )
        extract_candidates = partial(
            _extract_candidate_pieces, census=counter, length=length, crowded=crowded
        )
        spans = _find_duplicate_spans(
            ws.store(blocks.map_with(anchor_counts, extract_candidates, _PIECE_SCHEMA)),
            length,
            shard_bytes,
            ws,
        )
        deduplicated = blocks.map_with(spans, _remove_spans, _RESULT_SCHEMA)
        full_span = F.array(
            F.struct(
                F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")
            )
        )
        spans = F.when(F.col("is_copy"), full_span).otherwise(F.col("spans"))
        return materialize(deduplicated.withColumn("spans", spans).drop("is_copy"))


def _build_deduplicated_blocks(
    docs: DataFrame, length: int, block_bytes: int, ws: Workspace
) -> BlockStore:
    """Flag exact duplicates of earlier documents and clear their text, so each text is indexed only once."""
    n_bytes = F.length("text").cast("long")
    docs = docs.withColumns(
        {
            "n_bytes": n_bytes,
            "digest": F.when(n_bytes >= length, F.unhex(F.sha2("text", 256))),
        }
    )

    def add_block_number(block: pa.RecordBatch) -> Columns:
        return block.append_column("block", pa.repeat(block_number(block), len(block)))

    def clear_duplicate_texts(
        block: pa.RecordBatch, duplicates: pa.Table
    ) -> pa.RecordBatch:
        is_duplicate = pc.is_in(block["row"], combine_chunks(duplicates["row"]))
        text = pc.if_else(is_duplicate, b"", block["text"])
        return (
            block.drop_columns(["text", "digest"])
            .append_column("text", text)
            .append_column("is_copy", is_duplicate)
        )

    with workspace(docs.sparkSession) as temp_ws:
        blocks = BlockStore.store(docs, temp_ws, block_bytes)
        digests = temp_ws.store(
            blocks.map(
                add_block_number, "block long, row long, doc_id long, digest binary"
            )
        )
        digests = skew_join(
            digests,
            digests.groupBy("digest").agg(F.min("doc_id").alias("first")),
            "digest",
        )
        duplicates = digests.filter(
            F.coalesce("doc_id", F.lit(_NO_DOC_ID)) > F.col("first")
        )
        return blocks.edited(
            duplicates.select("block", "row"), clear_duplicate_texts, ws
        )


def _find_duplicate_spans(
    candidates: DataFrame, length: int, shard_bytes: int, ws: Workspace
) -> DataFrame:
    """Find duplicate spans per shard. Pieces with a skewed anchor are split into windows and sharded by window hash."""
    skewed_pieces, duplicate_pieces = _split_first_occurrences(
        candidates.filter("is_crowded"), ws
    )
    windows = skewed_pieces.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.length("piece") - length))
    )
    window = F.substring("piece", F.col("shift") + 1, length)
    starts = F.transform("starts", lambda start: start + F.col("shift"))
    windows = windows.withColumns(
        {"piece": window, "anchor": F.xxhash64(window), "starts": starts}
    ).drop("shift")
    windows, duplicate_windows = _split_first_occurrences(windows, ws)

    pieces = candidates.filter("piece IS NOT NULL AND NOT is_crowded").unionByName(
        windows
    )
    num_shards = (
        pieces.agg(F.sum(F.length("piece"))).first()[0] or 0
    ) // shard_bytes + 1
    sharded = pieces.select(
        F.pmod("anchor", F.lit(num_shards)).alias("shard"),
        "piece",
        "doc_id",
        "block",
        "starts",
    )
    spans = ws.store(
        map_groups(
            sharded, "shard", partial(_search_shard, length=length), _SPAN_SCHEMA
        )
    )
    for known_duplicates in (
        candidates.filter(F.isnull("piece")),
        duplicate_pieces,
        duplicate_windows,
    ):
        spans = spans.union(known_duplicates.select(spans.columns))
    return spans


def _split_first_occurrences(
    pieces: DataFrame, ws: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Split pieces into first occurrences and known duplicates.

    Any block may emit the same piece, but only the occurrence in the earliest document needs to be searched.
    """
    pieces = ws.store(
        skew_join(
            pieces, pieces.groupBy("piece").agg(F.min("doc_id").alias("first")), "piece"
        )
    )
    ends = F.transform("starts", lambda start: start + F.length("piece"))
    return pieces.filter("doc_id = first").drop("first"), pieces.filter(
        "doc_id > first"
    ).withColumn("ends", ends)


class _Pieces(NamedTuple):
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def at(self, selection: np.ndarray) -> _Pieces:
        return _Pieces(*(column[selection] for column in self))


def _anchor_width(length: int) -> int:
    """Return an anchor width large enough to make chance matches rare, yet small enough for many windows to share."""
    return length * 9 // 16 or 1


def _hash_windows(
    words: np.ndarray, positions: np.ndarray | slice, width: int
) -> np.ndarray:
    """Hash the ``width`` bytes starting at each of ``positions``."""
    hashes = np.uint64(width)
    for offset in range(0, width, 8):
        word = words[offset:][positions]
        hashes = (
            hashes
            + (
                word
                if width - offset >= 8
                else word & ((1 << 8 * (width - offset)) - 1)
            )
        ) * GOLDEN_GAMMA
        hashes ^= hashes >> 32
    return hashes


def _iter_anchor_changes(
    data: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, the positions where the anchor differs from the previous window's, and the new anchors."""
    width = _anchor_width(length)
    hashes_per_window = length - width + 1
    for chunk_start in range(0, len(data) - length + 1, _STRIDE):
        overlap = min(chunk_start, 1)
        chunk = data[chunk_start - overlap : chunk_start + _STRIDE + length - 1]
        min_hashes = _hash_windows(
            np.ascontiguousarray(sliding_uint64(chunk)),
            slice(len(chunk) - width + 1),
            width,
        )
        covered = 1
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        changes = run_offsets(min_hashes)[overlap:-1]
        yield changes + chunk_start - overlap, min_hashes[changes]


def _split_into_pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> _Pieces:
    """Split a block into pieces of at most ``length`` windows. Each window belongs to exactly one piece."""
    if len(data) < length:
        return _Pieces(
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        )
    changes, anchors = map(np.concatenate, zip(*_iter_anchor_changes(data, length)))
    text_starts = offsets[offsets < len(data)]
    insert_at = np.searchsorted(changes, text_starts, side="right")
    starts = np.insert(changes, insert_at, text_starts)
    anchors = np.insert(anchors, insert_at, anchors[insert_at - 1])
    text_ends = offsets[np.searchsorted(offsets, starts, side="right")]
    ends = np.minimum(np.append(starts[1:], len(data)), text_ends - length + 1)
    piece_counts = np.maximum(-((starts - ends) // length), 0)
    starts = np.repeat(starts, piece_counts) + length * concat_ranges(0, piece_counts)
    return _Pieces(
        starts,
        np.minimum(np.repeat(ends, piece_counts) - starts, length),
        mix64(np.repeat(anchors, piece_counts)),
    )


def _iter_padded_pieces(
    data: np.ndarray, pieces: _Pieces, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, the pieces as fixed-width rows and a mask of the bytes that belong to each piece."""
    rows = sliding_window_view(
        np.append(data, np.zeros(2 * length, np.uint8)), 2 * length
    )
    for chunk_start in range(0, len(pieces.starts) + 1, _STRIDE):
        chunk = slice(chunk_start, chunk_start + _STRIDE)
        yield rows[pieces.starts[chunk]], np.arange(2 * length) < pieces.windows[
            chunk, None
        ] + length - 1


def _group_identical_pieces(
    data: np.ndarray, pieces: _Pieces, doc_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sort order that groups identical pieces, earliest document first, and the group offsets.

    Sorting by hash only makes likely duplicates adjacent; equality is confirmed by comparing bytes.
    """
    first_hash, last_hash = (
        _hash_windows(sliding_uint64(data), positions, length)
        for positions in (pieces.starts, pieces.starts + pieces.windows - 1)
    )
    order = np.lexsort(
        (
            doc_ids,
            first_hash * GOLDEN_GAMMA + last_hash + pieces.windows.view(np.uint64),
        )
    )
    candidates = np.flatnonzero(
        (np.diff(pieces.anchors[order]) == 0) & (np.diff(pieces.windows[order]) == 0)
    )
    pairs = zip(
        *(
            _iter_padded_pieces(data, pieces.at(order[indices]), length)
            for indices in (candidates, candidates + 1)
        )
    )
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[candidates + 1] = np.concatenate(
        [((left != right) & mask).any(axis=1) for (left, mask), (right, _) in pairs]
    )
    return order, np.flatnonzero(is_boundary)


def _extract_candidate_pieces(
    block: pa.RecordBatch,
    answers: pa.Table,
    census: DistributedHashCounter,
    length: int,
    crowded: int,
) -> Columns:
    """Return the block's rows to shuffle: one per distinct piece with a non-unique anchor, for its earliest document.

    Occurrences in later documents of the block are duplicates regardless of the shard search. The last row lists their
    spans.
    """
    data, offsets = flatten_bytes(block["text"])
    pieces = _split_into_pieces(data, offsets, length)
    ends = pieces.starts + pieces.windows + length - 1
    counts = census.counts(pieces.anchors, answers)
    doc_ids = (
        block["doc_id"]
        .fill_null(_NO_DOC_ID)
        .to_numpy()[parent_indices(np.searchsorted(pieces.starts, offsets))]
    )

    candidates = np.flatnonzero(counts > 1)
    order, group_offsets = _group_identical_pieces(
        data, pieces.at(candidates), doc_ids[candidates], length
    )
    candidates = candidates[order]
    first_occurrences = candidates[group_offsets[:-1]]
    is_duplicate = (
        doc_ids[candidates] > doc_ids[first_occurrences][parent_indices(group_offsets)]
    )
    duplicate_starts, duplicate_ends = _merge_spans(
        pieces.starts[candidates[is_duplicate]], ends[candidates[is_duplicate]]
    )

    # Sort by text position: adjacent pieces overlap, so they compress much better.
    text_order = np.argsort(first_occurrences)
    selected = first_occurrences[text_order]
    starts = list_array(
        pieces.starts[candidates[~is_duplicate]],
        lengths_to_offsets(~is_duplicate)[group_offsets],
    ).take(text_order)
    content = np.concatenate(
        [
            rows[mask]
            for rows, mask in _iter_padded_pieces(data, pieces.at(selected), length)
        ]
    )
    content = binary_array(
        content, lengths_to_offsets(ends[selected] - pieces.starts[selected])
    )
    return {
        "block": np.full(len(selected) + 1, block_number(block)),
        "anchor": np.append(pieces.anchors[selected].view(np.int64), 0),
        "is_crowded": np.append(counts[selected] > crowded, False),
        "piece": pa.concat_arrays([content, pa.nulls(1, "binary")]),
        "doc_id": np.append(doc_ids[selected], 0),
        "starts": pa.concat_arrays([starts, pa.array([duplicate_starts], starts.type)]),
        "ends": list_array(
            duplicate_ends,
            np.append(np.zeros(len(selected) + 1, np.int64), len(duplicate_ends)),
        ),
    }


def _min_doc_id_per_window(
    data: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """For each position, return the minimum of ``doc_ids`` over all positions that start the same ``length`` bytes."""
    order = suffix_array(data)
    is_group_start = permuted_lcp_array(data, order)[order] < length
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = np.minimum.reduceat(
        doc_ids[order], np.flatnonzero(is_group_start)
    )[np.cumsum(is_group_start) - 1]
    return min_doc_ids


def _search_shard(pieces: pa.Table, length: int) -> Columns:
    """Return the spans of a shard's pieces that also occur in an earlier document, grouped by block."""
    pieces = pieces.sort_by("block")
    doc_ids = pieces["doc_id"].to_numpy()
    encoded = combine_chunks(pieces["piece"]).dictionary_encode()
    data, offsets = flatten_bytes(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    window_counts = np.diff(offsets)[codes] - length + 1
    piece_idx = parent_indices(lengths_to_offsets(window_counts))
    positions = concat_ranges(offsets[codes], window_counts)

    # Positions whose window would cross into the next piece get no document id.
    position_doc_ids = np.full(len(data), _NO_DOC_ID)
    np.minimum.at(position_doc_ids, positions, doc_ids[piece_idx])
    is_duplicate = (
        _min_doc_id_per_window(data, position_doc_ids, length)[positions]
        < doc_ids[piece_idx]
    )

    runs = run_offsets(piece_idx, is_duplicate)
    run_starts = runs[:-1]
    sizes = np.diff(runs) + length - 1
    run_starts, sizes = (
        run_starts[is_duplicate[run_starts]],
        sizes[is_duplicate[run_starts]],
    )
    starts, occurrence_offsets = flatten_lists(
        combine_chunks(pieces["starts"]).take(piece_idx[run_starts])
    )
    run_starts = run_starts[parent_indices(occurrence_offsets)]
    sizes = sizes[parent_indices(occurrence_offsets)]
    starts = starts + positions[run_starts] - offsets[codes[piece_idx[run_starts]]]
    blocks = pieces["block"].to_numpy()[piece_idx[run_starts]]
    block_offsets = run_offsets(blocks)
    return {
        "block": blocks[block_offsets[:-1]],
        "starts": list_array(starts, block_offsets),
        "ends": list_array(starts + sizes, block_offsets),
    }


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _remove_spans(block: pa.RecordBatch, spans: pa.Table) -> Columns:
    data, offsets = flatten_bytes(block["text"])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        np.concatenate(
            _merge_spans(
                flatten_lists(spans["starts"])[0], flatten_lists(spans["ends"])[0]
            )
        )
    ] = True
    is_removed = np.logical_xor.accumulate(is_boundary)[:-1]
    boundaries = np.union1d(np.flatnonzero(is_boundary), offsets)
    starts = boundaries[:-1][is_removed[boundaries[:-1]]]
    ends = boundaries[1:][is_removed[boundaries[:-1]]]
    span_offsets = np.searchsorted(starts, offsets)
    text_starts = offsets[parent_indices(span_offsets)]
    return {
        **{name: block[name] for name in ("doc_id", "n_bytes", "is_copy")},
        "spans": list_array(
            pa.StructArray.from_arrays(
                [starts - text_starts, ends - text_starts], ["start", "end"]
            ),
            span_offsets,
        ),
        "kept": binary_array(
            data[~is_removed], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
    }
