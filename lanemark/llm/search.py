"""Exact top-k search by inner product with the threshold algorithm (Fagin, Lotem and Naor, 2001)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.llm.arrays import (
    flatten_lists,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from lanemark.llm.tasks import arrow_schema, prepare_session, to_batch
from lanemark.operators.ranking import get_top_n_per_key

_NO_SCORE = np.iinfo(np.int64).min + 1
_MAX_SQUARED_LENGTH = 9.2e18
_CANDIDATE_BATCH_SIZE = 1024
_HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantize each component x of ``embedding`` to ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Components that are null, non-finite or outside the int64 range become null, which excludes the vector from search.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    vector = F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**63, F.floor(x)))
    return embeddings.select("vec_id", vector.alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    shard_values: int = 1 << 20,
    block_queries: int = 1024,
) -> DataFrame:
    """Return up to ``k`` candidates per query with the highest inner product, as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; extra columns are ignored. A query never matches its
    own id, and ties go to the smaller ``vec_id``. Shorter vectors, including empty ones, are zero-padded.
    Rows are dropped if the id, the vector or any component is null, or if the squared norm would overflow int64.
    Rows with the same id are deduplicated, keeping the lexicographically greatest vector.

    Candidates are partitioned into shards of about ``shard_values`` components, and queries into blocks of about
    ``block_queries`` rows. Each task searches one shard for one block and returns at most ``k`` rows per query.
    """
    if k < 1:
        raise ValueError("k must be positive")
    num_shards = (
        candidates.agg(F.sum(F.array_size("vector") + 1)).first()[0] or 0
    ) // shard_values + 1
    num_blocks = queries.count() // block_queries + 1
    schema = arrow_schema(_HIT_SCHEMA)

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        df = _deduplicate_valid_vectors(df).withColumn(
            partition_col,
            F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int"),
        )
        return df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        ).groupBy("shard", "block")

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return schema.empty_table()
        shard = shard.sort_by("vec_id")
        query_ids = block["vec_id"].to_numpy()
        candidate_ids = shard["vec_id"].to_numpy()
        vectors = _to_matrix(
            pa.chunked_array(block["vector"].chunks + shard["vector"].chunks)
        )
        positions = np.searchsorted(candidate_ids[:-1], query_ids)
        excluded_rows = np.where(candidate_ids[positions] == query_ids, positions, -1)
        result = threshold_search(
            vectors[: len(block)], vectors[len(block) :], k, excluded_rows
        )
        query_idx, rank = np.nonzero(result.rows >= 0)
        hits = {
            "query_id": query_ids[query_idx],
            "vec_id": candidate_ids[result.rows[query_idx, rank]],
            "score": result.scores[query_idx, rank],
        }
        return pa.table(to_batch(hits, schema))

    prepare_session(queries.sparkSession)
    grouped = partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
    grouped = grouped.cogroup(
        partition_and_replicate(candidates, "shard", num_shards, "block", num_blocks)
    )
    ranked = get_top_n_per_key(
        grouped.applyInArrow(search_shard, _HIT_SCHEMA),
        ["query_id"],
        [F.desc("score"), "vec_id"],
        k,
    )
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _deduplicate_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.filter(F.isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_LENGTH))
    return df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as zero-padded rows, using floats if all inner products stay exact and Python ints otherwise."""
    values, offsets = flatten_lists(vectors)
    matrix = np.zeros((len(vectors), np.diff(offsets).max(initial=1)), np.int64)
    matrix[parent_indices(offsets), concat_ranges(0, np.diff(offsets))] = values
    return matrix.astype(
        float if int(np.abs(matrix).max()) ** 2 * matrix.shape[1] < 2**53 else object
    )


class TopKResult(NamedTuple):
    """Per-query results: row indices of the top candidates (-1 for empty slots), their scores, and the scan depth."""

    rows: np.ndarray
    scores: np.ndarray
    depths: np.ndarray


def threshold_search(
    queries: np.ndarray, candidates: np.ndarray, k: int, excluded_rows: np.ndarray
) -> TopKResult:
    """Return the top ``k`` candidates per query, skipping its row in ``excluded_rows``. Ties go to the earlier row.

    Each dimension has a sorted list, scanned in descending order for a positive weight and ascending order for a
    negative one. Every candidate encountered is fully scored. The weighted sum of the values at the current depth is
    an upper bound on any unseen score, so a query stops once that bound falls below its k-th score. All queries scan
    the lists together, doubling the depth each iteration, which batches their random accesses into matrix products.
    """
    sorted_rows = np.argsort(candidates, axis=0)
    sorted_values = np.take_along_axis(candidates, sorted_rows, axis=0)
    result = TopKResult(
        np.full((len(queries), k), -1),
        np.full((len(queries), k), _NO_SCORE),
        np.zeros(len(queries), int),
    )
    active = np.arange(len(queries))
    seen = np.zeros(len(candidates), bool)
    depth = 0
    while len(active) and not seen.all():
        weights = queries[active]
        scan_range = slice(depth, depth := min(2 * depth + 1, len(candidates)))
        scanned_rows = np.append(
            sorted_rows[::-1][scan_range, (weights >= 0).any(axis=0)],
            sorted_rows[scan_range, (weights < 0).any(axis=0)],
        )
        new_rows = np.unique(scanned_rows[~seen[scanned_rows]])
        seen[new_rows] = True
        for rows in np.array_split(
            new_rows, len(new_rows) // _CANDIDATE_BATCH_SIZE + 1
        ):
            _update_top_k(
                result,
                active,
                rows,
                (weights @ candidates[rows].T).astype(np.int64),
                excluded_rows,
            )
        upper_bounds = (
            np.maximum(weights, 0) @ sorted_values[-depth]
            + np.minimum(weights, 0) @ sorted_values[depth - 1]
        )
        result.depths[active] = depth
        active = active[upper_bounds >= result.scores[active, -1]]
    return result


def _update_top_k(
    result: TopKResult,
    active: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
    excluded_rows: np.ndarray,
) -> None:
    k = result.rows.shape[1]
    query_idx, candidate_idx = np.nonzero(
        (scores >= result.scores[active, -1:]) & (rows != excluded_rows[active, None])
    )
    scores = np.append(result.scores[active], scores[query_idx, candidate_idx])
    rows = np.append(result.rows[active], rows[candidate_idx])
    query_idx = np.append(np.repeat(np.arange(len(active)), k), query_idx)
    order = np.lexsort((rows, -scores, query_idx))
    top_idx = order[run_offsets(query_idx[order])[:-1, None] + np.arange(k)]
    result.rows[active], result.scores[active] = rows[top_idx], scores[top_idx]
