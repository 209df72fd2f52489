"""DuckDB reference queries that document job output and provide expected results for tests.

They are written for clarity rather than speed, and read views named after the tables in the data
directory. ``sql/_layers.sql`` defines the layers shared by all queries.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def build_sql_statement(query: str) -> str:
    """Prepend the layer definitions to a query to form a self-contained statement."""
    return f"{(_SQL_DIR / '_layers.sql').read_text('utf-8')}SELECT * FROM (\n{query})"


def load_sql_definitions() -> dict[str, str]:
    """Load the reference SQL statement for each job that has one, keyed by job name."""
    return {
        file.name.removesuffix(".sql"): build_sql_statement(file.read_text("utf-8"))
        for file in sorted(_SQL_DIR.iterdir(), key=lambda file: file.name)
        if not file.name.startswith("_")
    }
