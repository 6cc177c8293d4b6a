"""Validate key uniqueness, referential integrity and timestamps in the raw tables.

Invalid keys are computed from the distinct keys and materialized first. They are usually few, so once Spark has their
size statistics it can broadcast them and select the failing rows without shuffling any source table.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.functions.dates import parse_timestamp
from lanemark.functions.predicates import any_null
from lanemark.operators.joins import skew_join
from lanemark.plans.scope import LANE_KEYS
from lanemark.sources.extracts import Extracts
from lanemark.sources.schemas import SCHEMAS
from lanemark.sources.scratch import materialize
from lanemark.sources.warehouse import Warehouse

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_KEYS_PER_TASK = 500_000


class KeyCheck(NamedTuple):
    """A foreign key check if ``parent`` is set, otherwise a uniqueness check. Null keys fail in both cases."""

    table: str
    key: tuple[str, ...]
    parent: str | None = None
    parent_key: tuple[str, ...] | None = None

    def bad_keys(
        self, sources: Extracts, keys_per_task: int = _KEYS_PER_TASK
    ) -> DataFrame:
        """Return the non-null keys that are missing from the parent table or, if there is no parent, duplicated.

        The partition count is derived from the row count. By default Spark would size partitions by shuffle bytes,
        but key-only rows take many times more space in a hash table than in a shuffle file. Pre-aggregating per input
        partition prevents a hot key from skewing a single task.
        """
        keys = sources[self.table].select(
            *self.key, F.lit(0 if self.parent else 1).alias("holders")
        )
        if self.parent:
            keys = keys.union(
                sources[self.parent].select(*(self.parent_key or self.key), F.lit(1))
            )
        num_partitions = max(
            keys.count() // keys_per_task + 1,
            sources.spark.sparkContext.defaultParallelism,
        )
        keys = keys.filter(~any_null(self.key)).withColumn(
            "partition", F.spark_partition_id()
        )
        for group_by in ((*self.key, "partition"), self.key):
            keys = (
                keys.repartition(num_partitions, *group_by)
                .groupBy(*group_by)
                .agg(F.sum("holders").alias("holders"))
            )
        return keys.filter(
            F.col("holders") == 0 if self.parent else F.col("holders") > 1
        ).drop("holders")


KEY_CHECKS = {
    "log_order": KeyCheck(
        "transport_order_change_log",
        ("parent_key",),
        "transport_orders",
        ("order_node_key",),
    ),
    "charge_order": KeyCheck(
        "freight_order_charges",
        ("freight_order_number",),
        "transport_orders",
        ("order_id",),
    ),
    "process_order": KeyCheck("tendering_process", ("order_key",), "transport_orders"),
    "step_process": KeyCheck(
        "tendering_steps", ("tendering_key",), "tendering_process"
    ),
    "request_step": KeyCheck("tendering_requests", ("step_key",), "tendering_steps"),
    "response_request": KeyCheck(
        "tendering_responses", ("request_key",), "tendering_requests"
    ),
    "response_carrier": KeyCheck(
        "tendering_responses", ("carrier_key",), "carrier_master"
    ),
    "position_header": KeyCheck("change_position", ("change_number",), "change_header"),
    "order_number": KeyCheck("transport_orders", ("order_id",)),
    "order_route": KeyCheck("transport_orders", LANE_KEYS, "dim_route"),
}
TIME_CHECK = "header_time"
CHECKED_TABLES = {name: check.table for name, check in KEY_CHECKS.items()} | {
    TIME_CHECK: "change_header"
}


def _union_check_results(results: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    labeled_results = (
        df.select(F.lit(name).alias("check_name"), "*") for name, df in results
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labeled_results,
    )


def find_failing_rows(sources: Extracts) -> dict[str, DataFrame]:
    """Return the source rows that fail each check, keyed by check name."""
    bad_keys = materialize(
        _union_check_results(
            (name, check.bad_keys(sources)) for name, check in KEY_CHECKS.items()
        )
    )
    failing_rows = {
        TIME_CHECK: sources["change_header"].filter(
            parse_timestamp("change_date", "change_time").isNull()
        )
    }
    for name, check in KEY_CHECKS.items():
        bad_keys_for_check = bad_keys.filter(F.col("check_name") == name).select(
            "check_name", *check.key
        )
        flagged = skew_join(sources[check.table], bad_keys_for_check, check.key, "left")
        failing_rows[name] = flagged.filter(
            any_null(check.key) | F.isnotnull("check_name")
        ).drop("check_name")
    return failing_rows


def validate_sources(sources: Extracts, warehouse: Warehouse) -> DataFrame:
    """Write the failing rows as JSON to ``source_quarantine`` and their counts to ``source_validation``.

    Returns the counts. A missing column or data type mismatch in a source fails the job before anything is written.
    """
    sources.check(SCHEMAS.keys() - {"contract_rates"})
    record = F.to_json(F.struct("*"), _JSON_OPTIONS).alias("record")
    quarantine = warehouse["source_quarantine"].replace(
        _union_check_results(
            (name, df.select(F.lit(CHECKED_TABLES[name]).alias("source_table"), record))
            for name, df in find_failing_rows(sources).items()
        )
    )
    checked_counts = _union_check_results(
        (name, sources[table].agg(F.count("*").alias("checked_rows")))
        for name, table in CHECKED_TABLES.items()
    )
    failed_counts = quarantine.groupBy("check_name").agg(
        F.count("*").alias("failed_rows")
    )
    return warehouse["source_validation"].replace(
        checked_counts.join(failed_counts, "check_name", "left").fillna(0)
    )
