"""Reference SQL for each job's output, in DuckDB's dialect, over the tables of an export.

Each query is in the ``sql`` folder next to its job. They are written for clarity rather than scale, and
the tests compare the Spark jobs against them. ``${name}`` inlines another query as a subquery;
the shared rules under ``plans/sql`` read from common table expressions that the calling query defines.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definition_names() -> set[str]:
    return set(_find_sql_files())


@cache
def sql_for(name: str) -> str:
    """Return the named query, with all referenced queries recursively inlined."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            dependency: f"(\n{sql_for(dependency)})"
            for dependency in template.get_identifiers()
        }
    )
