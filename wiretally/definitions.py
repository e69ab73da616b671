"""Independent reference definitions of the queries, written in DuckDB SQL.

Each definition is stored as ``sql/<query>.sql`` in its query's package. Definitions favor clarity
over scalability and may use the shared CTEs that ``definitions.sql`` derives from the input tables.
"""

from collections.abc import Callable
from importlib.resources import files


def get_sql_definition(query: Callable) -> str | None:
    """Return the self-contained reference SQL for ``query``, or None if it has no definition."""
    package = query.__module__.rpartition(".")[0]
    path = files(package) / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_relations(path.read_text(encoding="utf-8"))
        if path.is_file()
        else None
    )


def with_shared_relations(select_sql: str) -> str:
    """Prepend the shared CTEs from ``definitions.sql`` to a SELECT statement."""
    shared_ctes = (files(__package__) / "definitions.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{select_sql})"
