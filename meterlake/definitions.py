"""Reference SQL that defines each query's expected result, used to test the Spark code.

A query's SQL is stored at ``sql/<function name>.sql`` in its package. It is written for DuckDB over the tables of
an extract, and may use the shared CTEs in ``terms.sql``. The lake itself never runs this SQL.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

COMMON_TERMS_PATH = Path(__file__).with_name("terms.sql")


def get_sql_path(query_fn: Callable) -> Path:
    """Return the path of a query function's reference SQL file, which may not exist."""
    return Path(inspect.getfile(query_fn)).parent / "sql" / f"{query_fn.__name__}.sql"


def load_query_sql(query_fn: Callable) -> str:
    """Load a query function's reference SQL, including the shared CTEs."""
    return with_common_terms(get_sql_path(query_fn).read_text(encoding="utf-8"))


def with_common_terms(statement: str) -> str:
    """Wrap a ``SELECT`` statement so it can reference the shared CTEs."""
    return f"{COMMON_TERMS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"
