"""Independent DuckDB reference queries for cross-checking each result on sample data.

Each result has one file in the ``sql`` directory next to the code it checks. The queries assume the
default policy and view. A ``-- uses: a, b`` line declares a query's dependencies.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _collect_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    """Add a query and its transitive dependencies to ``resolved`` in topological order."""
    if name not in resolved:
        sql = _find_sql_files()[name].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                _collect_dependencies(dependency, resolved)
        resolved[name] = sql
    return resolved


def names() -> set[str]:
    """Return the names of all final and intermediate results that have a reference query."""
    return set(_find_sql_files())


def build_query(name: str) -> str:
    """Build a single CTE query for a result. Expects views named after the staging tables."""
    ctes = (
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_dependencies(name, {}).items()
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"
