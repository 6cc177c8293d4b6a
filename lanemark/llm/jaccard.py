"""Exact Jaccard similarity self-join on word shingles using vertical partitioning (Rong et al., 2017).

1. Shingles are 64-bit hashes. The hash space is range-partitioned into equal *fragments*, and every set is split at
   the same boundaries.
2. Shingles are counted across the corpus for prefix filtering: two sets can only link if they share one of their rarest
   shingles, their *prefix*. Sets whose prefix is unique to them are pruned. Equal-sized sets that differ only in unique
   shingles have the same overlap with every other set and are collapsed into one *node*. This covers exact duplicates
   and templated pages that differ only by an id.
3. Nodes are partitioned into *tiles* of bounded size, with similar nodes co-located. A *tile pair* compares the nodes
   of each tile that have a prefix shingle in the other. Document pairs are never materialized as rows.
4. For every tile pair, partial overlaps are computed independently per fragment, on any executor.
5. Partial overlaps are summed per node pair. Each tile pair emits every node's link count and one edge that preserves
   its connectivity, and connected components are computed from those edges.

Counting all links in a cluster of distinct near-duplicates is quadratic in the cluster size. When only components are
needed, a few tile pairs per tile connect the cluster first, and tile pairs that cannot change the result are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lanemark.llm.arrays import (
    binary_array,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
)
from lanemark.llm.blocks import BlockStore, block_number
from lanemark.llm.census import DistributedHashCounter
from lanemark.llm.components import connected_components
from lanemark.llm.tasks import SLICE_BYTES, Columns, doc_id, map_groups
from lanemark.llm.tiles import (
    assign_all_tile_pairs,
    assign_chained_tile_pairs,
    assign_cross_cluster_tile_pairs,
    assign_cluster_tiles,
    assign_tiles,
)
from lanemark.llm.words import EncodedWords, extend_ngram_hashes
from lanemark.operators.joins import skew_join
from lanemark.sources.scratch import Workspace, materialize, workspace

_BYTES_PER_SHINGLE = 6
_SHINGLES_PER_GROUP = 1 << 19
_PAIRS_PER_GROUP = 1 << 20
_MAX_MATRIX_CELLS = 1 << 22

_SET_SCHEMA = """block long, row long, doc_id long, text_hash long, size long,
    fingerprint binary, shared long, family long, prefix array<long>"""
_OVERLAP_SCHEMA = "low long, high long, lows int, nodes array<long>, sizes array<long>, copies array<long>, overlaps binary"


def jaccard_components(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    *,
    count_links: bool = True,
    fragments: int = 4,
    tile_seats: int = 512,
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``n_links`` (the number of other rows it links to). Texts are split on ASCII whitespace, with A to Z
    lowercased. A shingle is ``words`` consecutive words, or the whole text if it is shorter. With ``count_links=False``,
    ``n_links`` is omitted and the same components are computed far more cheaply for large near-duplicate clusters.

    A null text, or one without words, has an empty set and links to nothing. Every row is a document, so duplicate rows
    link to each other, while rows that share only an id do not. ``component_id`` is null only if all ids in the
    component are null. Texts are compared in full regardless of length, and extra columns are ignored. The remaining
    arguments only control partitioning.
    """
    with workspace(docs.sparkSession) as work:
        hashed_docs = docs.select(
            doc_id(),
            F.col("text").cast("string"),
            F.xxhash64("text").alias("text_hash"),
        )
        blocks = BlockStore.store(hashed_docs, work, block_bytes)
        components = _SimilaritySelfJoin(
            blocks, work, words, percent, fragments, tile_seats
        ).components(count_links)
        return materialize(components.drop("block", "row", "first_row"))


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    *,
    fragments: int = 4,
    tile_seats: int = 512,
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Keep exactly one row per component of :func:`jaccard_components`, preserving all columns.

    The row with the smallest id is kept. Ties are broken by text hash rather than by input order.
    """
    renamed_docs = docs.toDF(
        *(
            name if name == "text" else f"column_{index}"
            for index, name in enumerate(docs.columns)
        )
    )
    column_names = renamed_docs.columns
    id_col = F.col(column_names[docs.columns.index("doc_id")]).cast("long")

    def drop_rows(block: pa.RecordBatch, duplicates: pa.Table) -> Columns:
        return block.filter(
            ~np.isin(block["row"].to_numpy(), duplicates["row"].to_numpy())
        ).select(column_names)

    with workspace(docs.sparkSession) as work:
        blocks = BlockStore.store(
            renamed_docs.withColumns(
                {"doc_id": id_col, "text_hash": F.xxhash64("text")}
            ),
            work,
            block_bytes,
        )
        components = _SimilaritySelfJoin(
            blocks, work, words, percent, fragments, tile_seats
        ).components(count_links=False)
        duplicates = components.filter(F.col("row") != F.col("first_row")).select(
            "block", "row"
        )
        return materialize(
            blocks.map_with(
                duplicates, drop_rows, renamed_docs.schema.toNullable().toDDL()
            )
        ).toDF(*docs.columns)


@dataclass(frozen=True)
class _SimilaritySelfJoin:
    """Runs the similarity self-join over the texts in ``blocks``, materializing each step in ``work``."""

    blocks: BlockStore
    work: Workspace
    words: int
    percent: int
    fragments: int
    tile_seats: int

    def __post_init__(self) -> None:
        if (
            min(self.words, self.fragments, self.tile_seats) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "words, fragments and tile_seats must be positive, and percent between 1 and 100"
            )

    def components(self, count_links: bool) -> DataFrame:
        """Return the :func:`jaccard_components` output plus ``block``, ``row`` and the component's ``first_row``."""
        signatures = self._sets()
        nodes = self._nodes(signatures)
        if count_links:
            return self._place(
                signatures, nodes, self._compare(nodes, assign_all_tile_pairs(nodes))
            )
        return self._place(signatures, nodes, self._connect(nodes)).drop("n_links")

    def _sets(self) -> DataFrame:
        shingle_size = self.words
        hash_counter = DistributedHashCounter.sized_for(
            self.blocks.text_bytes() // _BYTES_PER_SHINGLE
        )
        counts = hash_counter.take(
            self.blocks,
            lambda block: _build_shingle_sets(block["text"], shingle_size)[0],
            self.work,
        )
        compute_signatures = partial(
            _compute_block_signatures,
            census=hash_counter,
            words=shingle_size,
            percent=self.percent,
        )
        return self.work.store(
            self.blocks.map_with(counts, compute_signatures, _SET_SCHEMA)
        )

    def _nodes(self, signatures: DataFrame) -> DataFrame:
        """Collapse equivalent sets into nodes and assign tiles. A node's id is the row id of its first document."""
        first_doc = F.min(
            F.struct(
                F.isnull("doc_id").alias("has_no_id"),
                "doc_id",
                "text_hash",
                "row",
                "block",
            )
        )
        nodes = signatures.filter(F.isnotnull("fingerprint")).groupBy(
            "fingerprint", "family", "size", "shared"
        )
        nodes = nodes.agg(
            first_doc.alias("first"),
            F.count("*").alias("copies"),
            F.any_value("prefix").alias("prefix"),
        )
        return self.work.store(
            assign_tiles(nodes.withColumn("node", F.col("first.row")), self.tile_seats)
        )

    def _compare(self, nodes: DataFrame, seats: DataFrame) -> DataFrame:
        seats = self.work.store(seats)
        assigned_nodes = nodes.join(seats.select("node").distinct(), "node").select(
            "first.block", "node"
        )
        split_sets = partial(
            _split_sets_into_segments, words=self.words, fragments=self.fragments
        )
        segments = self.blocks.map_with(
            assigned_nodes, split_sets, "node long, segments array<binary>"
        )
        return self.work.store(
            _link_tile_pairs(seats, segments, self.percent, self.fragments)
        )

    def _connect(self, nodes: DataFrame) -> DataFrame:
        """Return a reduced set of links that yields the same connected components as the full set."""
        if nodes.filter("is_crowded").isEmpty():
            return self._compare(nodes, assign_all_tile_pairs(nodes))
        roots = connected_components(
            self._compare(nodes, assign_chained_tile_pairs(nodes)), self.work
        )
        clustered_nodes = self.work.store(
            assign_cluster_tiles(nodes, roots, self.tile_seats)
        )
        endpoints = F.explode(F.array("node", "root")).alias("node")
        known_links = roots.select(
            endpoints, F.col("root").alias("other"), F.lit(1).alias("links")
        )
        return self._compare(
            nodes, assign_cross_cluster_tile_pairs(clustered_nodes)
        ).unionByName(known_links)

    def _place(
        self, signatures: DataFrame, nodes: DataFrame, links: DataFrame
    ) -> DataFrame:
        """Join each node's component and link count back to its documents."""
        node_components = nodes.join(
            connected_components(links, self.work), "node", "left"
        )
        node_components = node_components.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        copies_match = _meets_jaccard_threshold(
            F.col("shared"), 2 * F.col("size"), self.percent
        )
        n_links = F.zeroifnull("links") + F.when(
            copies_match, F.col("copies") - 1
        ).otherwise(0)
        root = F.coalesce("root", "node").alias("root")
        node_components = node_components.select(
            "fingerprint", "first", root, n_links.alias("n_links")
        ).filter(F.col("n_links") > 0)
        node_components = skew_join(
            node_components.drop("first"),
            node_components.groupBy("root").agg(F.min("first").alias("first")),
            "root",
        )

        doc_components = skew_join(
            signatures.filter(F.isnotnull("fingerprint")),
            node_components,
            "fingerprint",
            "left",
        )
        doc_components = doc_components.unionByName(
            signatures.filter(F.isnull("fingerprint")), allowMissingColumns=True
        )
        return doc_components.select(
            "block",
            "row",
            F.coalesce("first.row", "row").alias("first_row"),
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("first.doc_id", "doc_id").alias("component_id"),
            F.zeroifnull("n_links").alias("n_links"),
        )


def _meets_jaccard_threshold(overlap, size_sum, percent: int):
    """Check whether the Jaccard similarity is at least ``percent``. Accepts NumPy arrays or Spark Columns."""
    return 100 * overlap >= percent * (size_sum - overlap)


def _build_shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text, sorted by hash, and their offsets."""
    words = EncodedWords.split(
        pc.ascii_lower(texts.cast(pa.large_string()).fill_null(""))
    )
    word_counts = np.diff(words.offsets)
    # Zero-pad every text so that the first shingle of a short text covers all of its words.
    shingles = padded = np.insert(
        words.hashes()[words.codes], np.repeat(words.offsets[1:], length - 1), 0
    )
    for ngram_length in range(2, length + 1):
        shingles = extend_ngram_hashes(shingles, padded, ngram_length)
    starts = words.offsets[:-1] + (length - 1) * np.arange(len(word_counts))
    shingle_counts = np.maximum(word_counts - length + 1, word_counts > 0)
    shingles = np.concatenate(
        [
            np.sort(shingles[start : start + count])
            for start, count in zip(starts, shingle_counts)
        ]
    )
    distinct_offsets = run_offsets(
        parent_indices(lengths_to_offsets(shingle_counts)), shingles
    )
    return shingles[distinct_offsets[:-1]], np.searchsorted(
        distinct_offsets, lengths_to_offsets(shingle_counts)
    )


def _compute_block_signatures(
    block: pa.RecordBatch,
    answers: pa.Table,
    census: DistributedHashCounter,
    words: int,
    percent: int,
) -> Columns:
    shingles, offsets = _build_shingle_sets(block["text"], words)
    counts = census.counts(shingles, answers)
    sizes = np.diff(offsets)
    # A link requires this many shared shingles, so one must be among the rarest (size - min_overlap + 1).
    min_overlap = -(-sizes * percent // 100)
    signatures = [(None,) * 4] * len(block)
    for row in np.flatnonzero(
        np.diff(lengths_to_offsets(counts > 1)[offsets]) >= np.maximum(min_overlap, 1)
    ):
        doc_slice = slice(offsets[row], offsets[row + 1])
        signatures[row] = _compute_set_signature(
            shingles[doc_slice], counts[doc_slice], min_overlap[row]
        )
    return {
        "block": np.full(len(block), block_number(block)),
        **{name: block[name] for name in ("row", "doc_id", "text_hash")},
        "size": sizes,
        **dict(zip(("fingerprint", "shared", "family", "prefix"), zip(*signatures))),
    }


def _compute_set_signature(
    shingles: np.ndarray, counts: np.ndarray, min_overlap: int
) -> tuple[bytes, int, int, np.ndarray]:
    """Return the fingerprint, count, clustering key and prefix of the shingles a set shares with other sets.

    The clustering key (the ``family`` column) is the first shingle with roughly the set's median frequency. Edits are
    rarer than that and boilerplate is more frequent, so most variants of a text get the same key.
    """
    size = len(shingles)
    shingles = shingles[counts > 1]
    counts = counts[counts > 1]
    frequency_order = np.argsort(counts, kind="stable")
    median = counts[frequency_order[len(counts) // 2]]
    clustering_key = shingles.view(np.int64)[
        ((counts >= median // 2) & (counts // 2 <= median)).argmax()
    ]
    prefix = shingles.view(np.int64)[frequency_order[: len(shingles) - min_overlap + 1]]
    return (
        xxh3_128_digest(shingles, seed=size),
        len(shingles),
        int(clustering_key),
        prefix,
    )


def _split_sets_into_segments(
    block: pa.RecordBatch, wanted: pa.Table, words: int, fragments: int
) -> Columns:
    """Split the shingle set of each node in ``wanted`` into one segment per fragment.

    Few nodes are requested, so their shingles are recomputed rather than stored.
    """
    block = block.filter(np.isin(block["row"].to_numpy(), wanted["node"].to_numpy()))
    if not len(block):
        return {"node": [], "segments": []}
    shingles, offsets = _build_shingle_sets(block["text"], words)
    segment_ids = parent_indices(offsets) * fragments + (
        (shingles >> 32).view(np.int64) * fragments >> 32
    )
    segment_offsets = np.searchsorted(
        segment_ids, np.arange(len(block) * fragments + 1)
    )
    segments = list_array(
        binary_array(shingles, 8 * segment_offsets),
        fragments * np.arange(len(block) + 1),
    )
    return {"node": block["row"], "segments": segments}


def _link_tile_pairs(
    seats: DataFrame, segments: DataFrame, percent: int, fragments: int
) -> DataFrame:
    """Return, per tile pair and node, the number of ``links`` and the first node of its local component as ``other``."""
    tile_pairs = seats.groupBy("low", "high").agg(
        F.count("*").alias("nodes"), F.sum("size").alias("shingles")
    )
    # Small tile pairs are batched together. The constants model the fixed overhead per node and per tile pair.
    costs = F.sum(F.col("shingles") + 64 * F.col("nodes")), F.sum(
        F.col("nodes") * F.col("nodes") + 256
    )
    shingle_cost, pair_cost = (total or 0 for total in tile_pairs.agg(*costs).first())

    assigned_segments = skew_join(seats, segments, "node")
    assigned_segments = assigned_segments.select(
        *seats.columns, F.posexplode("segments").alias("fragment", "segment")
    )
    group_key = F.pmod(
        F.xxhash64("low", "high", "fragment"),
        F.lit(shingle_cost // _SHINGLES_PER_GROUP + 1),
    )
    partial_overlaps = map_groups(
        assigned_segments.withColumn("group", group_key),
        "group",
        _count_overlaps,
        _OVERLAP_SCHEMA,
    )
    group_key = F.pmod(
        F.xxhash64("low", "high"), F.lit(pair_cost * fragments // _PAIRS_PER_GROUP + 1)
    )
    sum_overlaps = partial(_sum_overlaps, percent=percent)
    return map_groups(
        partial_overlaps.withColumn("group", group_key),
        "group",
        sum_overlaps,
        "node long, other long, links long",
    )


def _tile_pair_slices(num_low_nodes: int, num_nodes: int) -> tuple[slice, slice]:
    """Return the node slices for a tile pair's matrix rows and columns. For a self-pair, both cover all nodes."""
    return slice(num_low_nodes), slice(num_low_nodes % num_nodes, num_nodes)


def _compute_overlap_matrix(
    shingles: np.ndarray, offsets: np.ndarray, num_low_nodes: int
) -> np.ndarray:
    """Compute the overlaps between different segments of a tile pair using incidence matrix products."""
    num_nodes = len(offsets) - 1
    rows, columns = _tile_pair_slices(num_low_nodes, num_nodes)
    order = np.argsort(shingles)
    frequencies = np.diff(run_offsets(shingles[order]))
    order = order[np.repeat(frequencies > 1, frequencies)]
    node_indices = parent_indices(offsets)[order]
    shingle_offsets = run_offsets(shingles[order])
    overlaps = np.zeros((num_low_nodes, columns.stop - columns.start), np.int32)
    chunk_size = _MAX_MATRIX_CELLS // num_nodes + 1
    for chunk_start in range(0, len(shingle_offsets) - 1, chunk_size):
        chunk_offsets = shingle_offsets[chunk_start : chunk_start + chunk_size + 1]
        incidence = np.zeros((num_nodes, len(chunk_offsets) - 1), np.float32)
        incidence[
            node_indices[chunk_offsets[0] : chunk_offsets[-1]],
            parent_indices(chunk_offsets),
        ] = 1
        overlaps += (incidence[rows] @ incidence[columns].T).astype(np.int32)
    return overlaps


def _count_overlaps(seats: pa.Table) -> Columns:
    """Return partial overlaps per tile pair and fragment, as a compressed matrix of the narrowest integer dtype."""
    seats = seats.sort_by(
        [(name, "ascending") for name in ("low", "high", "fragment", "is_high", "node")]
    )
    columns = {
        name: seats[name].to_numpy()
        for name in ("low", "high", "fragment", "is_high", "node", "size", "copies")
    }
    group_offsets = run_offsets(columns["low"], columns["high"], columns["fragment"])
    low_node_counts = np.diff(lengths_to_offsets(~columns["is_high"])[group_offsets])
    segments = seats["segment"].to_numpy()
    compress = zstandard.ZstdCompressor(level=1).compress

    def iter_compressed_matrices() -> Iterator[bytes]:
        for group_segments, num_low_nodes in zip(
            np.split(segments, group_offsets[1:-1]), low_node_counts
        ):
            shingles = np.frombuffer(b"".join(group_segments), np.uint64)
            offsets = lengths_to_offsets(list(map(len, group_segments))) // 8
            overlaps = _compute_overlap_matrix(shingles, offsets, num_low_nodes)
            yield compress(overlaps.astype(np.min_scalar_type(overlaps.max())))

    return {
        "low": columns["low"][group_offsets[:-1]],
        "high": columns["high"][group_offsets[:-1]],
        "lows": low_node_counts,
        "nodes": list_array(columns["node"], group_offsets),
        "sizes": list_array(columns["size"], group_offsets),
        "copies": list_array(columns["copies"], group_offsets),
        "overlaps": list(iter_compressed_matrices()),
    }


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while (
        roots != (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1))
    ).any():
        roots = min_roots[min_roots]
    return roots


def _sum_overlaps(partial_overlaps: pa.Table, percent: int) -> Columns:
    table = partial_overlaps.sort_by([("low", "ascending"), ("high", "ascending")])
    group_offsets = run_offsets(table["low"].to_numpy(), table["high"].to_numpy())
    tile_pairs = table.take(group_offsets[:-1])
    matrices = np.split(table["overlaps"].to_numpy(), group_offsets[1:-1])
    (nodes, offsets), (sizes, _), (copies, _) = (
        flatten_lists(tile_pairs[name]) for name in ("nodes", "sizes", "copies")
    )
    roots = np.zeros_like(nodes)
    link_counts = np.zeros_like(nodes)
    decompress = zstandard.ZstdDecompressor().decompress
    for (start, end), num_low_nodes, partial_matrices in zip(
        pairwise(offsets), tile_pairs["lows"].to_numpy(), matrices
    ):
        node_slice = slice(start, end)
        rows, columns = _tile_pair_slices(num_low_nodes, end - start)
        size_sums = sizes[node_slice][rows, None] + sizes[node_slice][columns]
        overlaps = np.zeros_like(size_sums)
        for buffer in map(decompress, partial_matrices):
            overlaps += np.frombuffer(
                buffer, f"u{len(buffer) // size_sums.size}"
            ).reshape(size_sums.shape)
        adjacency = np.zeros((end - start, end - start), bool)
        adjacency[rows, columns] = _meets_jaccard_threshold(
            overlaps, size_sums, percent
        )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        roots[node_slice], link_counts[node_slice] = (
            nodes[node_slice][_find_component_roots(adjacency)],
            adjacency @ copies[node_slice],
        )
    return {
        "node": nodes[link_counts > 0],
        "other": roots[link_counts > 0],
        "links": link_counts[link_counts > 0],
    }
