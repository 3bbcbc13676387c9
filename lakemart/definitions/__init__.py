"""Reference implementations of the queries in DuckDB SQL.

They favor clarity over speed and share no code with the Spark jobs, so tests can compare the two.
Each package stores a query's SQL in `sql/<query>.sql`. A directive such as
`-- uses: exam, eligible` includes shared CTEs from this package's own `sql` folder.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)


def get_sql_definition(query: Callable) -> str | None:
    """Return the full reference SQL for a query function, or None if it has no SQL definition."""
    package = query.__module__.rpartition(".")[0]
    path = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return (
        prepend_shared_ctes(path.read_text(encoding="utf-8"))
        if path.is_file()
        else None
    )


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement uses, including transitive dependencies."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> str:
        for name in (
            name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
        ):
            if name not in ctes:
                path = resources.files(__name__) / "sql" / f"{name}.sql"
                ctes[name] = resolve_dependencies(path.read_text(encoding="utf-8"))
        return _USES_PATTERN.sub("", sql)

    body = resolve_dependencies(statement)
    if not ctes:
        return body
    cte_definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{body})"
