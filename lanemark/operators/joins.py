"""Equi-joins on potentially skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EXTRA_KEY = "_second_key"


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return ``left.join(right, on, how)``, planned so that adaptive query execution (AQE) can split skewed partitions.

    AQE splits a skewed join only if both inputs come directly from the join's own shuffles and no downstream operator
    relies on its partitioning. Joining an aggregate on its grouping key, or grouping by the join key afterwards,
    silently disables the optimization. A second join key derived from the first leaves the result unchanged, but gives
    the join a partitioning that no adjacent operator shares. A side that Spark measures as small is still broadcast.

    In a left, semi or anti join only the left side can be split, so the right side must have few rows per key.
    Spark measures skew in compressed bytes, which hides skew from identical rows; deduplicate before the join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # Nearly constant, so it adds negligible shuffle data, but not a literal that the optimizer could remove.
    derived_key = F.expr(f"hash(`{keys[0]}`) = 0")
    joined = left.withColumn(_EXTRA_KEY, derived_key).join(
        right.withColumn(_EXTRA_KEY, derived_key), [*keys, _EXTRA_KEY], how
    )
    return joined.drop(_EXTRA_KEY)
