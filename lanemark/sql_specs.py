"""DuckDB reference SQL that defines each query's expected output, used to validate the Spark plans.

The statements live in each package's ``sql`` folder, one file per result. A file can reference other results by name
if its first line declares them as ``-- needs: a, b``, or inline a whole statement with a ``{{name}}`` placeholder.
The SQL favours readability over performance.
"""

from __future__ import annotations

import re
from pathlib import Path

_DEPENDENCY_PREFIX = "-- needs:"


def names() -> list[str]:
    return sorted(_find_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained SELECT over the source tables, with its dependencies as CTEs."""
    files = _find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = files[cte_name].read_text(encoding="utf-8")
        if sql.startswith(_DEPENDENCY_PREFIX):
            for dependency in (
                sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
            ):
                add_cte(dependency.strip())
        ctes[cte_name] = re.sub(
            r"\{\{(\w+)}}", lambda match: build_statement(match[1]), sql
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
