"""Reference DuckDB SQL queries that compute each job's expected result from the input tables.

The queries are written for clarity, not speed, and share no logic with the jobs, which are tested
against them. ``<job>.sql`` may reference any table defined in ``shared/``; the referenced tables
are prepended as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def list_jobs_with_sql() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(_list_sql_files(files(__name__)))


def build_job_sql(job: str) -> str:
    """Build a job's reference query, including the shared tables it depends on as CTEs."""
    shared_files = _list_sql_files(files(__name__) / "shared")
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for table in _TABLE_REFERENCE_PATTERN.findall(sql):
            if table in shared_files and table not in ctes:
                definition = shared_files[table].read_text(encoding="utf-8")
                resolve_dependencies(definition)
                ctes[table] = definition

    statement = (files(__name__) / f"{job}.sql").read_text(encoding="utf-8")
    resolve_dependencies(statement)
    if not ctes:
        return statement
    cte_sql = ",\n".join(
        f"{table} AS (\n{definition})" for table, definition in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})"


def _list_sql_files(folder: Traversable) -> dict[str, Traversable]:
    return {
        file.name.removesuffix(".sql"): file
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    }
