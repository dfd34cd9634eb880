"""Reference SQL for the named queries, stored next to their code so tests can compare results.

The statements use the DuckDB dialect and refer to the input tables by name. They are not installed
with the package.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def load_equivalent_sql(query: Callable) -> str | None:
    """Read ``sql/<query name>.sql`` from the query's package.

    Return None if the query has no SQL equivalent.
    """
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None
