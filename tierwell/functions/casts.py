"""Casts whose behaviour does not depend on the session's ANSI mode or time zone."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from tierwell.errors import BAD_VALUE_PREFIX, InvalidArgumentError
from tierwell.functions.clock import to_utc_ntz
from tierwell.functions.names import column, quoted, sql_string_literal

# Lossless widening conversions for each numeric type.
_WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint", "float", "double"),
    "smallint": ("int", "bigint", "float", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}

# These values round up to a float just outside their type's range. Spark casts that float back
# to the original value, so a round-trip check alone would miss the precision loss.
_MAX_VALUES = {"int": 2**31 - 1, "bigint": 2**63 - 1}

# The only formats accepted in text input, by target type.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TEXT_FORMATS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _INTEGER_PATTERN + r"(\.[0-9]+)?([eE][+-]?[0-9]+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def exact_cast(name: str, types: Mapping[str, str], target: str) -> Column:
    """Cast a column to ``target``, failing the job if the cast would change any value.

    ``types`` maps every column in the DataFrame to its type. The error message includes the
    value and column name, plus the period if the period columns are present.
    """
    source, col_sql = types[name], quoted(name)
    cast_sql = f"try_cast({col_sql} AS {target})"
    if "string" in (source, target):
        return _cast_or_raise(name, types, target, cast_sql)
    round_trip_check = f"try_cast({cast_sql} AS {source}) = {col_sql}"
    if source in _MAX_VALUES and target in ("float", "double"):
        round_trip_check += f" AND {col_sql} != {_MAX_VALUES[source]}"
    return _cast_or_raise(
        name, types, target, f"if({round_trip_check}, {cast_sql}, NULL)"
    )


def truncating_cast(name: str, types: Mapping[str, str], target: str) -> Column:
    """Cast like ``exact_cast``, but allow precision loss: 1.9 becomes the integer 1."""
    return _cast_or_raise(name, types, target, f"try_cast({quoted(name)} AS {target})")


def _cast_or_raise(
    name: str, types: Mapping[str, str], target: str, cast_or_null: str
) -> Column:
    source, col_sql = types[name], quoted(name)
    if source == target:
        return column(name)
    if target in _WIDER_TYPES.get(source, ()):
        return expr(f"CAST({col_sql} AS {target})")
    if (source, target) == ("timestamp", "timestamp_ntz"):
        return to_utc_ntz(column(name))
    message_parts = [sql_string_literal(f"{BAD_VALUE_PREFIX} {name}")]
    if "year" in types and "month" in types:
        message_parts.append("format_string(' of period %s-%s', year, month)")
    message_parts += [
        "': '",
        f"CAST({col_sql} AS STRING)",
        sql_string_literal(f" does not fit {target}."),
    ]
    raise_sql = f"raise_error(concat({', '.join(message_parts)}))"
    raise_unless_null = f"if({col_sql} IS NULL, NULL, {raise_sql})"
    return expr(f"coalesce({cast_or_null}, {raise_unless_null})")


def parse_text(text: Column, target: str) -> Column:
    """Parse a string as ``target``, returning null unless it matches the accepted format.

    Spark's built-in cast also accepts ``NaN``, ``1d`` or a date-only string for a timestamp,
    which would let malformed records pass validation.
    """
    if target not in _TEXT_FORMATS:
        raise InvalidArgumentError(f"no text format is defined for type {target}")
    return when(text.rlike(rf"\A{_TEXT_FORMATS[target]}\z"), text.try_cast(target))
