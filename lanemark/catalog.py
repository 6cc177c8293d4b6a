"""Registry of queries and streaming jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from lanemark.jobs.merges import EarlierCostMerge, LateChargeMerge, Merge
from lanemark.streaming.changes import ChangeBurstMerge, ChangeEventMerge, TakeoverMerge
from lanemark.streaming.pricing import DeviationAlerts, RouteBenchmarkMerge
from lanemark.streaming.tenders import TenderingTypeMerge, UnansweredRequestMerge

_PACKAGES = (
    "jobs",
    "plans",
    "reports",
    "benchmarks",
    "tendering",
    "history",
    "quality",
    "estimation",
    "streaming",
)

# The public functions of each package's ``queries`` module. All take a session and a source and return a DataFrame.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        import_module(f"lanemark.{package}.queries") for package in _PACKAGES
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

# Maps a query name to the merge that incrementally updates its result.
MERGES: dict[str, type[Merge]] = {
    merge_cls.name: merge_cls
    for merge_cls in (
        LateChargeMerge,
        EarlierCostMerge,
        RouteBenchmarkMerge,
        DeviationAlerts,
        TenderingTypeMerge,
        UnansweredRequestMerge,
        ChangeEventMerge,
        TakeoverMerge,
        ChangeBurstMerge,
    )
}
