"""Run small, independent Spark checks concurrently, since a single check leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_NUM_THREADS = 6


def get_selected_cases(
    request: pytest.FixtureRequest, *param_names: str
) -> list[tuple]:
    """Return the values of the named parameters for each selected parametrized test in the requesting module."""
    tests = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    return [tuple(test.callspec.params[name] for name in param_names) for test in tests]


def run_concurrently(check: Callable, cases: list[tuple]) -> dict[tuple, Future]:
    """Run ``check`` on each case and return the completed futures, whose ``result()`` re-raises any exception.

    The last element of each case is a query name. One streaming query is submitted first, because PySpark
    initializes its callbacks without a lock when the first stream starts.
    """
    first_stream = [case for case in cases if case[-1].startswith("stream_")][:1]
    with ThreadPoolExecutor(_NUM_THREADS) as pool:
        return {
            case: pool.submit(check, *case)
            for case in dict.fromkeys([*first_stream, *cases])
        }
