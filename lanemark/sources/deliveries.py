"""Split a source table into batches in arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.sources.extracts import Extracts

# The column that best approximates the arrival order of each table's rows.
ARRIVAL_COLUMNS = {
    "transport_orders": "created_timestamp",
    "transport_order_change_log": "loaded_at",
    "freight_order_charges": "created_timestamp",
    "tendering_requests": "sent_at",
    "tendering_responses": "responded_at",
    "change_header": "loaded_at",
    "change_position": "change_number",
}


def split_at_cutoffs(
    sources: Extracts, table: str, cutoffs: Sequence[date | str]
) -> list[DataFrame]:
    """Split a table into ``len(cutoffs) + 1`` batches. Rows with a null arrival value go in the first batch."""
    df = sources[table]
    column_name = ARRIVAL_COLUMNS[table]
    arrival = F.col(column_name)
    bounds = [
        F.lit(str(cutoff)).cast(df.schema[column_name].dataType) for cutoff in cutoffs
    ]
    range_filters = (
        (arrival >= start) & (arrival < end) for start, end in pairwise(bounds)
    )
    return [
        df.filter(condition)
        for condition in (
            arrival.isNull() | (arrival < bounds[0]),
            *range_filters,
            arrival >= bounds[-1],
        )
    ]


def split_into_even_batches(
    sources: Extracts, table: str, num_batches: int
) -> list[DataFrame]:
    """Split a table into two or more batches of similar size, in arrival order."""
    quantiles = F.percentile_approx(
        ARRIVAL_COLUMNS[table], [i / num_batches for i in range(1, num_batches)], 100
    )
    cutoffs = sources[table].agg(quantiles.cast("array<string>")).first()[0]
    if cutoffs is None:
        return [
            sources[table],
            *[sources[table].filter(F.lit(False))] * (num_batches - 1),
        ]
    return split_at_cutoffs(sources, table, cutoffs)
