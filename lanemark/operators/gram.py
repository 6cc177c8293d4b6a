"""Co-occurrence sums computed as a matrix product instead of a self-join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TILE_SIZE = 1024


def compute_gram_matrix(vectors: DataFrame, tile_size: int = _TILE_SIZE) -> DataFrame:
    """Sum ``weight * v * v.T`` over sparse vectors and return the nonzero entries as rows ``(i, j, value)``.

    Each input row is one vector: ``ids`` (array<bigint>, no duplicates), ``values`` (array<double>) and ``weight``.
    A task multiplies a whole batch of vectors at once, in square tiles of ``tile_size`` ids to bound memory usage. Its
    output therefore grows with the number of distinct ids rather than the number of vectors.
    """

    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx = batch["ids"].value_parent_indices().to_numpy()
            values, weights = (
                batch["values"].flatten().to_numpy(),
                batch["weight"].to_numpy(),
            )
            ids, col_idx = np.unique(
                batch["ids"].flatten().to_numpy(), return_inverse=True
            )

            def build_dense_block(start: int, rows: np.ndarray) -> np.ndarray:
                in_block = (
                    (col_idx >= start)
                    & (col_idx < start + tile_size)
                    & np.isin(row_idx, rows)
                )
                dense = np.zeros((len(rows), min(tile_size, len(ids) - start)))
                dense[
                    np.searchsorted(rows, row_idx[in_block]), col_idx[in_block] - start
                ] = values[in_block]
                return dense

            rows_by_tile = {
                start: np.unique(row_idx[col_idx // tile_size == start // tile_size])
                for start in range(0, len(ids), tile_size)
            }
            for left, left_rows in rows_by_tile.items():
                for right, right_rows in rows_by_tile.items():
                    rows = np.intersect1d(left_rows, right_rows, assume_unique=True)
                    product = (
                        build_dense_block(left, rows).T * weights[rows]
                    ) @ build_dense_block(right, rows)
                    i, j = np.nonzero(product)
                    yield pa.record_batch(
                        {
                            "i": ids[left + i],
                            "j": ids[right + j],
                            "value": product[i, j],
                        }
                    )

    typed_vectors = vectors.select(
        F.col("ids").cast("array<bigint>"),
        F.col("values").cast("array<double>"),
        F.col("weight").cast("double"),
    )
    partial_sums = typed_vectors.mapInArrow(
        multiply_batches, "i bigint, j bigint, value double"
    )
    return (
        partial_sums.groupBy("i", "j")
        .agg(F.sum("value").alias("value"))
        .filter(F.col("value") != 0)
    )
