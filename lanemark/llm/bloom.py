"""A Bloom filter built in Spark and probed with numpy, used to drop non-matching rows before a join's shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD_INDEX_BITS = 20
# The top bits of a hash select a 64-bit word, and the six bits at each of these shifts select a bit within it.
_PROBE_SHIFTS = (0, 6, 12, 18)


@dataclass(frozen=True)
class BloomFilter:
    """A fixed 8 MB Bloom filter. The false positive rate grows with the hash count: about 1 in 10,000 at a million."""

    cells: np.ndarray

    @classmethod
    def broadcast(cls, df: DataFrame, hash_col: str) -> Broadcast[BloomFilter]:
        """Build and broadcast a filter from a column of uniformly distributed 64-bit hashes."""
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(`{hash_col}`, {shift}) & 63))"
            for shift in _PROBE_SHIFTS
        )
        word_index = F.shiftrightunsigned(hash_col, 64 - _WORD_INDEX_BITS).alias("cell")
        nonzero_words = (
            df.groupBy(word_index)
            .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
            .toArrow()
        )
        words = np.zeros(1 << _WORD_INDEX_BITS, np.int64)
        words[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return df.sparkSession.sparkContext.broadcast(cls(words.view(np.uint64)))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that may be in the filter."""
        words = self.cells[(hashes >> (64 - _WORD_INDEX_BITS)).view(np.int64)]
        indices = np.flatnonzero(words)
        for shift in _PROBE_SHIFTS:
            indices = indices[
                (words[indices] >> (hashes[indices] >> shift & 63) & 1).astype(bool)
            ]
        return indices
