"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    regexp_count,
    sha2,
    shiftrightunsigned,
    substring,
    transform,
    unhex,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def digest(value: Column) -> Column:
    """Return the first 16 bytes of a string or binary's SHA-256, as a join or grouping key."""
    return unhex(substring(sha2(value, 256), 1, 32))


def document_key(doc_id: Column, text_digest: Column) -> Column:
    """Build a non-null composite key from the document id and text digest."""
    return concat(text_digest, coalesce(doc_id.cast("string"), lit("")).cast("binary"))


def null_safe_key(value: Column) -> Column:
    """Convert a string to a null-safe join key, where null matches only null."""
    return coalesce(concat(lit("="), value), lit(""))


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / float(2**52)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda x: body(x))[0]


def unwrap_row(df: DataFrame, extra_columns: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct back into the caller's columns and add ``extra_columns``.

    The struct prevents name collisions with an operator's intermediate columns. An extra column
    replaces one of the same name. Fields are selected individually so that Spark can prune unused
    ones from every shuffle.
    """
    field_names = df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in field_names}
    columns |= {name: value.alias(name) for name, value in extra_columns.items()}
    return df.select(*columns.values())
