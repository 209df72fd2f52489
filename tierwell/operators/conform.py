"""Handle schema drift by conforming column names, order and types to a declared schema."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    concat_ws,
    explode,
    lit,
    trim,
    when,
)

from tierwell.errors import InvalidValueError, UnexpectedColumnError, MissingColumnError
from tierwell.functions.casts import exact_cast, parse_text
from tierwell.functions.money import is_finite
from tierwell.functions.names import column, quoted
from tierwell.periods import PERIOD_COLUMNS, LOAD_TIMESTAMP_COLUMN

BAD_COLUMNS = "bad_columns"


def lowercase_names(rows: DataFrame, origin: str = "the input") -> DataFrame:
    """Lowercase all column names, raising an error if this results in duplicates."""
    names = [name.lower() for name in rows.columns]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise UnexpectedColumnError(
            f"column {', '.join(duplicates)} occurs more than once in {origin}"
        )
    return rows if names == rows.columns else rows.toDF(*names)


def require_columns(
    rows: DataFrame, names: Iterable[str], origin: str = "the input"
) -> None:
    present = set(rows.columns)
    if missing := [name for name in names if name not in present]:
        raise MissingColumnError(
            f"column {', '.join(missing)} is missing from {origin}"
        )


def conform(
    rows: DataFrame,
    types: Mapping[str, str],
    origin: str = "the input",
    cast: Callable[[str, Mapping[str, str], str], Column] = exact_cast,
) -> DataFrame:
    """Cast and reorder columns to match ``types``, keeping any extra columns at the end.

    Column names are matched case-insensitively and lowercased. The operation is idempotent.
    By default, a value that cannot be represented in its declared type fails the job.
    """
    rows = lowercase_names(rows, origin)
    require_columns(rows, types, origin)
    source_types = dict(rows.dtypes)
    declared_cols = [
        (
            quoted(name)
            if source_types[name] == dtype
            else cast(name, source_types, dtype).alias(name)
        )
        for name, dtype in types.items()
    ]
    try:
        return rows.select(
            *declared_cols,
            *(quoted(name) for name in source_types if name not in types),
        )
    except AnalysisException as exc:
        reason = str(exc).splitlines()[0]
        raise InvalidValueError(
            f"a column of {origin} cannot take its declared type: {reason}"
        ) from exc


def conform_text(
    rows: DataFrame, types: Mapping[str, str], origin: str = "the input"
) -> DataFrame:
    """Like ``conform``, but set unparseable values to null and record them in ``bad_columns``.

    Values are trimmed before parsing. Blank values become null and are not parse errors.
    """
    parsed, names = _parse_text_columns(lowercase_names(rows, origin), types)
    typed = parsed.drop(*names).withColumnsRenamed(
        {f"_parsed_{name}": name for name in names}
    )
    return conform(typed, types, origin)


def unreadable_text(
    rows: DataFrame, types: Mapping[str, str], origin: str = "the input"
) -> DataFrame:
    """Return rows that ``conform_text`` cannot fully parse, with declared columns as strings."""
    parsed, _ = _parse_text_columns(lowercase_names(rows, origin), types)
    # Filter with explode: a predicate would be pushed down and duplicate all the parsing.
    nonempty_bad_columns = explode(array_remove(array(BAD_COLUMNS), ""))
    text_df = conform(parsed, dict.fromkeys(types, "string"), origin)
    return text_df.select(
        *map(quoted, types), *PERIOD_COLUMNS, nonempty_bad_columns.alias(BAD_COLUMNS)
    )


def _parse_text_columns(
    rows: DataFrame, types: Mapping[str, str]
) -> tuple[DataFrame, list[str]]:
    """Add ``_parsed_<name>`` for each string column that needs a cast, and ``bad_columns``.

    Each step is a separate projection. With a single expression per column, the generated code
    would repeat subexpressions and grow too large for the JVM to compile.
    """
    source_types = dict(rows.dtypes)
    names = [
        name
        for name in types
        if source_types.get(name) == "string" and types[name] != "string"
    ]
    trimmed = {}
    parsed = {}
    finite = {}
    parse_errors = []
    for name in names:
        text_col = f"_trimmed_{name}"
        parsed_col = f"_parsed_{name}"
        trimmed[text_col] = trim(column(name))
        parsed[parsed_col] = parse_text(column(text_col), types[name])
        if types[name] == "double":
            finite[parsed_col] = when(is_finite(column(parsed_col)), column(parsed_col))
        parse_errors.append(
            when((column(text_col) != "") & column(parsed_col).isNull(), name)
        )
    parsed_df = rows.withColumns(trimmed).withColumns(parsed).withColumns(finite)
    bad_columns = concat_ws(
        ",", array_compact(array(*parse_errors).cast("array<string>"))
    )
    return parsed_df.withColumn(BAD_COLUMNS, bad_columns).drop(*trimmed), names


def resolve_load_timestamp(loaded_at: datetime | None = None) -> datetime:
    """Return ``loaded_at`` or now in UTC, truncated to seconds. Naive times are assumed UTC."""
    timestamp = loaded_at or datetime.now(UTC)
    return timestamp.replace(microsecond=0, tzinfo=timestamp.tzinfo or UTC).astimezone(
        UTC
    )


def with_load_timestamp(
    rows: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Add the load timestamp as a literal, so a retried task writes the same value."""
    return rows.withColumn(
        LOAD_TIMESTAMP_COLUMN, lit(resolve_load_timestamp(loaded_at))
    )
