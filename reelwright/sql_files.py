"""Reference SQL statements for validating query results with DuckDB on a small dataset.

Each ``sql/<name>.sql`` file reads the input tables and the results of any files it declares as dependencies in a
``-- uses: one, another`` line.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement_names() -> set[str]:
    """Return the names of all results that have a SQL file."""
    return {path.stem for path in _PACKAGE.glob("*/sql/*.sql")}


def read_statement(name: str) -> str:
    """Read one SQL file without resolving its dependencies."""
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def duckdb_sql(name: str) -> str:
    """Return the self-contained SQL statement for a result."""
    return with_dependencies(read_statement(name))


def with_dependencies(statement: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions."""
    graph = {}
    pending = _parse_dependencies(statement)
    while pending:
        name = pending.pop()
        if name not in graph:
            graph[name] = _parse_dependencies(read_statement(name))
            pending += graph[name]
    topological_order = TopologicalSorter(graph).static_order()
    ctes = [
        f"{name} AS MATERIALIZED (\n{read_statement(name)})"
        for name in topological_order
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def _parse_dependencies(statement: str) -> list[str]:
    return [
        name for line in _USES_PATTERN.findall(statement) for name in line.split(", ")
    ]
