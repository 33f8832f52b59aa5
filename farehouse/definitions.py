"""Reference SQL queries that define each job's expected output, in the DuckDB dialect.

Each query lives in a ``sql`` directory next to its job. The queries favour clarity over speed, and
the tests compare the Spark jobs against them. A ``-- uses:`` line declares a query's dependencies.
An ``-- include:`` line inlines another query instead, so its tables resolve in the enclosing scope.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _read_sql(name: str) -> str:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        "^-- include: (.+)$", lambda m: build_query(m[1]), sql, flags=re.MULTILINE
    )


def list_definition_names() -> set[str]:
    return set(_find_sql_files())


def build_query(name: str) -> str:
    """Return the named query with its dependencies resolved, so it needs only the input tables."""
    return prepend_ctes(_read_sql(name))


def prepend_ctes(query: str) -> str:
    """Prepend a query's direct and transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in re.findall("^-- uses: (.+)$", sql, re.MULTILINE):
            for name in line.split(", "):
                if name not in ctes:
                    dependency_sql = _read_sql(name)
                    collect_dependencies(dependency_sql)
                    ctes[name] = dependency_sql

    collect_dependencies(query)
    if not ctes:
        return query
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})"
