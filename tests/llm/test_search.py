from math import inf, nan

import numpy as np
import pytest

from lanemark.llm.queries import nearest_vectors
from lanemark.llm.search import quantize, threshold_search, top_k
from lanemark.llm.statements import NEAREST_VECTORS_SQL
from tests.compare import assert_same_rows
from tests.llm.corpora import assert_matches_duckdb, documents

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force(rows, k):
    for query_id, query in rows:
        scores = [
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("dimensions", [1, 2, 3])
def test_threshold_search_terminates_early_and_breaks_ties(dimensions):
    vectors = (
        np.random.default_rng(dimensions)
        .integers(-30, 30, (4000, dimensions))
        .astype(float)
    )
    queries = vectors[np.abs(vectors).sum(axis=1) > 0][:50]
    result = threshold_search(queries, vectors, 5, np.full(len(queries), -1))
    assert (result.rows == np.argsort(-queries @ vectors.T, kind="stable")[:, :5]).all()
    assert result.depths.max() < len(vectors) / 3


@pytest.mark.parametrize("largest", [3, 1_000_000_000])
def test_sharded_top_k_matches_brute_force(spark, largest):
    rng = np.random.default_rng(1)
    rows = [
        (index, (largest - rng.integers(0, 7, rng.integers(0, 6))).tolist())
        for index in range(90)
    ]
    rows += [(100 + index, rows[1][1]) for index in range(45)]
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    assert_same_rows(
        top_k(vectors_df, vectors_df, 7, shard_values=150, block_queries=50).collect(),
        brute_force(rows, 7),
    )


def test_top_k_skips_invalid_vectors_and_returns_all_when_fewer_than_k(spark):
    rows = [(1, [0.5, -0.01]), (2, [1.0]), (2, [1.0]), (3, []), (None, [1.0, 1.0])]
    rows += enumerate(
        [None, [None, 1.0], [nan, 1.0], [inf, 1.0], [-inf], [1e30], [1e12]], 10
    )
    vectors_df = quantize(documents(spark, rows, "vec_id long, embedding array<float>"))
    assert_same_rows(
        top_k(vectors_df, vectors_df, 20).collect(),
        brute_force([(1, [32, -1]), (2, [64]), (3, [])], 20),
    )
    assert (
        top_k(vectors_df, vectors_df.limit(0), 3).collect()
        == top_k(vectors_df.limit(0), vectors_df, 3).collect()
        == []
    )


def test_nearest_vectors_query_matches_duckdb(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    assert_matches_duckdb(
        nearest_vectors(spark, str(source_dir)),
        NEAREST_VECTORS_SQL,
        source_dir,
        "embeddings",
    )
