"""The warehouse folder where jobs publish their tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from lanemark.sources.scratch import new_scratch_path
from lanemark.sources.tables import Table

# Overrides for tables that do not use the default layout of unpartitioned Parquet.
_LAYOUTS = {
    "benchmark_rates": {"partition_by": "ship_month"},
    "route_month_benchmarks": {"file_format": "csv"},
    "source_quarantine": {"partition_by": "check_name"},
}


class Warehouse:
    """A catalog of published tables, accessed by name: ``Warehouse(spark, folder)["cost_balance"].read()``.

    If ``folder`` is omitted, a new scratch folder is used and cleaned up when the application exits.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "warehouse")

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, self.path(name), **_LAYOUTS.get(name, {}))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def new_model_folder(self, name: str) -> str:
        """Return a unique path for a fitted model, so saving it never overwrites a previous version."""
        return self.path(f"models/{name}/{uuid.uuid4()}")
