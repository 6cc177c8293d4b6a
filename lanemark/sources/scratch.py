"""Scratch storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lanemark.sources.files import Folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str | None], str] = {}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir`` that lasts until the application ends."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    cache_key = (sc.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        folder = Folder(
            spark,
            f"{checkpoint_dir or _get_local_temp_dir(sc.master)}/lanemark-{uuid.uuid4().hex}",
        )
        folder.create_temporary()
        _application_folders[cache_key] = folder.path
    return f"{_application_folders[cache_key]}/{prefix}-{uuid.uuid4().hex}"


def _get_local_temp_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back, so it is computed only once.

    Unlike a cache, the copy survives executor loss, truncates the lineage, and gives Spark accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Workspace:
    """A folder for the intermediate tables of one job."""

    path: str

    def store(self, df: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the copy is deleted with the workspace."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path, compression="zstd")
        return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary workspace for a job with many large steps, and delete it when the ``with`` block exits.

    Inside the block Spark also deletes each step's shuffle files once its result is written, so peak disk usage is
    that of the largest step rather than the sum of all steps. Pass the final result through :func:`materialize`.
    """
    with _early_shuffle_cleanup(spark), Folder(
        spark, new_scratch_path(spark, "job")
    ).created_for_a_while() as folder:
        yield Workspace(folder.path)


@contextmanager
def _early_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. Only the job that enabled it disables it, so overlapping jobs restore the setting."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP).lower() != "true"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP, "false")
