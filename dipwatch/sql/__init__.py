"""Reference implementations of the exact queries, in plain DuckDB SQL over the input tables.

The statements favour clarity over performance, and the tests validate the Spark jobs against them.
A query's SQL is in ``sql/<function name>.sql`` next to its module. A ``$name`` macro expands to the
shared subquery or expression in this directory's ``name.sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def get_statement_path(query: Callable) -> Path:
    """Return the path of a query's reference SQL file, which may not exist."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def load_sql(query: Callable) -> str:
    """Load a query's reference SQL and expand its macros."""
    return expand_macros(get_statement_path(query).read_text())


def expand_macros(statement: str) -> str:
    """Recursively expand every ``$name`` macro in a SQL statement."""

    def expand_match(match: re.Match) -> str:
        return (
            "("
            + expand_macros(Path(__file__).with_name(f"{match[1]}.sql").read_text())
            + ")"
        )

    return re.sub(r"\$([a-z_]+)", expand_match, statement)
