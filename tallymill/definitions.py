"""Reference SQL definitions of the queries.

Each query with an exact result has a ``.sql`` file of the same name next to its module. The SQL
targets DuckDB, reads views named after the input tables, and is not optimized for scale. The
tests compare each query's output with that of its reference SQL.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def definition_path(query: Callable) -> Path:
    """Return the path to the reference SQL file for ``query``. The file may not exist."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def load_sql_definition(query: Callable) -> str:
    """Load the reference SQL statement that returns the same rows as ``query``."""
    return definition_path(query).read_text(encoding="utf-8")
