"""Reference DuckDB SQL over the input tables, used to verify job results independently.

The statements live in ``sql`` directories next to the jobs and are named after them.
In a statement, ``{{name}}`` includes another file in parentheses, and
``{{name: argument}}`` also substitutes the argument for ``$1`` in that file.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:: ([^{}]*))?\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/**/*.sql"))}


def load_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    num_replaced = 1
    while num_replaced:
        sql, num_replaced = _INCLUDE_PATTERN.subn(
            lambda match: f"({load_statement(match[1]).replace('$1', match[2] or '')}\n)",
            sql,
        )
    return sql


def load_job_statements() -> dict[str, str]:
    """Load the statements that produce each job's full result, keyed by job name."""
    return {
        name: load_statement(name)
        for name, path in _find_sql_files().items()
        if path.parent.name == "sql"
    }
