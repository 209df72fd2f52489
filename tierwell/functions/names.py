"""SQL quoting and escaping for identifiers and strings from files or callers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Escape and backtick-quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or spaces."""
    return col(quoted(name))
