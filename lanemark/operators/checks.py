"""Data quality checks that fail a job before it publishes an invalid table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.functions.predicates import any_null


class DataError(ValueError):
    """Raised when data violates a constraint that a job depends on."""


def require_key(df: DataFrame, key: Sequence[str], dataset_name: str) -> int:
    """Return the row count, or raise :class:`DataError` if ``key`` has null or duplicate values."""
    is_invalid = (F.col("count") > 1) | any_null(key)
    key_stats = (
        df.groupBy(*key)
        .count()
        .agg(
            F.count("*").alias("keys"),
            F.count_if(is_invalid).alias("bad_keys"),
            F.min(F.when(is_invalid, F.struct(*key))).alias("example"),
        )
        .first()
    )
    if key_stats["bad_keys"]:
        example = key_stats["example"].asDict()
        raise DataError(
            f"{dataset_name}: {key_stats['bad_keys']} keys are missing or repeated, such as {example}"
        )
    return key_stats["keys"]
