"""Independent DuckDB SQL reference implementations used to test the Spark queries.

Each file is one ``SELECT`` over the input tables. A ``-- uses: a, b as c`` directive exposes the
results of files ``a`` and ``b`` to that query as tables ``a`` and ``c``.
"""

import re
from importlib.resources import files


def duckdb_sql(name: str) -> str:
    """Build the full SQL statement for a query file, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    body = _resolve_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql})" for table, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{body})" if ctes else body


def _resolve_dependencies(name: str, ctes: dict[str, str]) -> str:
    """Recursively add a file's dependencies to ``ctes`` and return its SQL.

    Names already in ``ctes`` keep their first definition.
    """
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            source, _, alias = dependency.partition(" as ")
            if (alias or source) not in ctes:
                ctes[alias or source] = _resolve_dependencies(source, ctes)
    return sql
