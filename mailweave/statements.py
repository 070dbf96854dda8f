"""Reference SQL implementations of the queries.

The statements favor readability over scalability. They run on DuckDB, with each input table as a
view of the same name. A ``-- Uses: a, b`` line includes other statements as CTEs.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

from mailweave.queries import QUERY_PACKAGES


def load_statement(name: str) -> str:
    """Return the SQL statement `name` with all its dependencies included."""
    return compose_sql(f"-- Uses: {name}\nSELECT * FROM {name}")


def has_statement(name: str) -> bool:
    """Return whether a statement called `name` exists."""
    return any(path.is_file() for path in _candidate_paths(name))


def compose_sql(sql: str) -> str:
    """Return `sql` with its direct and transitive dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{text})" for name, text in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def _resolve_dependencies(sql: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in re.findall(r"^-- Uses: (.+)$", sql, re.MULTILINE):
        for name in line.split(", "):
            text = _read_statement(name)
            dependencies |= _resolve_dependencies(text) | {name: text}
    return dependencies


def _read_statement(name: str) -> str:
    for path in _candidate_paths(name):
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise KeyError(f"no SQL statement is called {name!r}")


def _candidate_paths(name: str) -> list[Traversable]:
    return [files(package) / "sql" / f"{name}.sql" for package in QUERY_PACKAGES]
