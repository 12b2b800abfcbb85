"""Reference DuckDB SQL for validating query results against a second engine.

Each file in `sql/` is a single SELECT that can reference the input tables and other files by name.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in sorted(SQL_FOLDER.glob("*.sql"))
    }


def inline_dependencies(query: str) -> str:
    """Return `query` with the SQL files it depends on, directly or transitively, inlined as CTEs."""
    statements = load_statements()
    dependencies = {}
    to_visit = [("result", query)]
    while to_visit:
        name, sql = to_visit.pop()
        dependencies[name] = sorted(
            statements.keys() & re.findall(r"\b(?:FROM|JOIN) (\w+)", sql)
        )
        to_visit += [
            (dep, statements[dep])
            for dep in dependencies[name]
            if dep not in dependencies
        ]
    sql_by_name = statements | {"result": query}
    ctes = ",\n".join(
        f"{name} AS (\n{sql_by_name[name]}\n)"
        for name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM result"


def equivalent_sql(name: str) -> str:
    """Return the SQL statement that produces the same rows as the query called `name`."""
    return inline_dependencies(load_statements()[name])
