"""Reference SQL statements, in the DuckDB dialect, for testing query results.

A query's statement is the file of the same name in the `sql` directory next to its module. A
`${name}` placeholder expands to another statement in that directory, falling back to the shared
cleaning steps in `operators/sql`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "operators" / "sql"


def get_sql_statement(query: Callable) -> str | None:
    """Return a query's fully expanded SQL, or None if it has no SQL equivalent."""
    sql_dir = Path(inspect.getfile(inspect.unwrap(query))).parent / "sql"
    return (
        _expand_template(query.__name__, sql_dir)
        if (sql_dir / f"{query.__name__}.sql").exists()
        else None
    )


def _expand_template(name: str, sql_dir: Path) -> str:
    if not (sql_dir / f"{name}.sql").exists():
        sql_dir = _SHARED_SQL_DIR
    template = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"\n{_expand_template(match[1], sql_dir)}",
        template,
    )
