"""Compare Spark results with each other and with their reference SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

from lanemark import FreightModel, sql_specs

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPES.get(duckdb_type, duckdb_type.lower())


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``source_dir``."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def run_sql_spec(name: str, model: FreightModel) -> list[Row]:
    """Run the named SQL spec against the model's source tables and return its rows."""
    with connect(model.sources.folder) as connection:
        relation = connection.sql(sql_specs.build_statement(name))
        row_factory = Row(*relation.columns)
        return [row_factory(*values) for values in relation.fetchall()]


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual.collect(), expected.collect())


def assert_matches_sql(result: DataFrame, sql: str, source_dir: str) -> int:
    """Assert that column names, types and rows match the output of ``sql``, and return the row count."""
    with connect(source_dir) as connection:
        relation = connection.sql(sql)
        types = [
            (name, _to_spark_type(str(dtype)))
            for name, dtype in zip(relation.columns, relation.types, strict=True)
        ]
        expected = relation.fetchall()
    assert result.dtypes == types, f"{result.dtypes} != {types}"
    assert_same_rows(result.collect(), expected)
    return len(expected)
