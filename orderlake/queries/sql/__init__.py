"""Reference DuckDB SQL for queries with exact results, run over views named after the tables.

The statements are written for clarity and share no code with the Spark jobs, so the tests can
compare the two implementations. ``{{name}}`` expands to the subquery in ``shared/name.sql``.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__)


def expand_subqueries(sql: str) -> str:
    """Recursively expand the shared subquery placeholders in ``sql``."""

    def load_subquery(match: re.Match) -> str:
        return f"({expand_subqueries((_SQL_FOLDER / 'shared' / f'{match[1]}.sql').read_text('utf-8'))})"

    return re.sub(r"\{\{(\w+)\}\}", load_subquery, sql)


def load_statement(query_name: str) -> str:
    """Load the SQL statement for ``query_name`` with its shared subqueries expanded."""
    return expand_subqueries((_SQL_FOLDER / f"{query_name}.sql").read_text("utf-8"))


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    names = (entry.name for entry in _SQL_FOLDER.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))
