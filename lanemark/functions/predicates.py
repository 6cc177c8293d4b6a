"""Predicates over lists of patterns or columns, with SQL null semantics."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIKE_PREFIX_PATTERN = re.compile(r"([^%_\\]+)_%")
_WILDCARDS = {"%": ".*", "_": "."}


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def any_null(columns: Iterable[str]) -> Column:
    return any_of(F.isnull(name) for name in columns)


def like_any(text: Column, patterns: Iterable[str]) -> Column:
    """Check whether the text matches any of the given SQL LIKE patterns.

    Spark evaluates each pattern containing an underscore as a separate full-string regex match. Using prefix checks,
    which are also pushed down to the Parquet scan, and one combined regex for the rest is several times faster.
    """
    prefixes, regexes = [], []
    for pattern in patterns:
        if prefix_match := _LIKE_PREFIX_PATTERN.fullmatch(pattern):
            prefixes.append(prefix_match[1])
        else:
            regexes.append(_like_to_regex(pattern))
    conditions = [text.startswith(prefix) & (text != prefix) for prefix in prefixes]
    return any_of(
        [*conditions, text.rlike("(?s)" + "|".join(regexes))] if regexes else conditions
    )


def _like_to_regex(pattern: str) -> str:
    tokens = [
        _WILDCARDS.get(token) or re.escape(token[-1])
        for token in re.findall(r"(?s)\\.|.", pattern)
    ]
    tokens = tokens[1:] if tokens[:1] == [".*"] else [r"\A", *tokens]
    return "".join(tokens[:-1] if tokens[-1:] == [".*"] else [*tokens, r"\z"])
