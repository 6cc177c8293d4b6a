"""Streaming jobs, backfilled from a folder of source tables.

Each job replays the full history in three batches, restarting the stream between them, and returns its result table.
If ``target_dir`` is set, the job can then resume on live data: see :func:`lanemark.streaming.runner.start_inbox_stream`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanemark.params import Params
from lanemark.plans.model import Source
from lanemark.streaming.changes import ChangeBurstMerge, ChangeEventMerge, TakeoverMerge
from lanemark.streaming.pricing import DeviationAlerts, RouteBenchmarkMerge
from lanemark.streaming.runner import backfill
from lanemark.streaming.tenders import TenderingTypeMerge, UnansweredRequestMerge


def stream_tendering_type(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Update each order's spot or non-spot classification as log lines arrive."""
    return backfill(TenderingTypeMerge.open(spark, source, params, target_dir))


def stream_unanswered_requests(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Track tender requests with no response by the deadline as requests and responses arrive."""
    return backfill(UnansweredRequestMerge.open(spark, source, params, target_dir))


def stream_route_benchmarks(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Update the benchmarks per route and month as charges arrive."""
    return backfill(RouteBenchmarkMerge.open(spark, source, params, target_dir))


def stream_deviation_alerts(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Price fleet orders as they arrive and raise one alert for each significant deviation."""
    return backfill(DeviationAlerts.open(spark, source, params, target_dir))


def stream_change_events(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Build change events by joining headers and positions that arrive independently."""
    return backfill(ChangeEventMerge.open(spark, source, params, target_dir))


def stream_fleet_takeovers(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Track orders taken over by the fleet as change documents arrive."""
    return backfill(TakeoverMerge.open(spark, source, params, target_dir))


def stream_change_bursts(
    spark: SparkSession,
    source: Source,
    params: Params | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Detect edit bursts per order as change documents arrive."""
    return backfill(ChangeBurstMerge.open(spark, source, params, target_dir))
