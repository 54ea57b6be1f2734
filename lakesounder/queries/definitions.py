"""Reference definitions of the reports, written in DuckDB SQL over the raw tables.

The queries prioritize readability over scalability and share no code with the Spark jobs, so they serve as both
documentation and an independent correctness check.
"""

from __future__ import annotations

import inspect
from pathlib import Path

from lakesounder.queries import Query

_SHARED_CTES_PATH = Path(__file__).with_name("shared_terms.sql")


def with_shared_ctes(select_sql: str) -> str:
    """Build a runnable statement by prepending the CTEs in ``shared_terms.sql`` to a query."""
    return (
        f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{select_sql})"
    )


def sql_definition(query: Query) -> str | None:
    """Load a report's sibling ``.sql`` file as a runnable statement, or None if absent (non-deterministic reports)."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_shared_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )
