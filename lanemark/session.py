"""A Spark session tuned for the jobs. Job results do not depend on the session configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # The model generates more classes than the default codegen cache holds, and merges rerun the same plans per batch.
    # These three settings let later plans reuse classes that the JVM has already compiled.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding the defaults. The caller configures the master."""
    return (
        SparkSession.builder.appName("lanemark")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
