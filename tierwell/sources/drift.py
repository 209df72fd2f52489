"""Detect schema drift between source files and the declared types, reading only Parquet footers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tierwell.session import create_metadata_df
from tierwell.sources.landing import LandingFolder

_REPORT_SCHEMA = (
    "source_file string, column_name string, column_position int, source_type string,"
    " bronze_type string, status string, renamed boolean"
)


def detect_schema_drift(
    landing: LandingFolder, declared_types: Mapping[str, str]
) -> DataFrame:
    """Return one row per monthly file and column, describing how a load would handle the column.

    ``status`` is ``same``, ``retyped`` or ``extra``, or ``missing`` for a declared column that
    the file lacks. ``renamed`` indicates whether lowercasing changes the name.
    """
    report_rows = []
    for file in landing.files():
        for position, field in enumerate(file.schema, start=1):
            name, source_type = field.name.lower(), field.dataType.simpleString()
            declared_type = declared_types.get(name)
            status = (
                "extra"
                if declared_type is None
                else "same" if declared_type == source_type else "retyped"
            )
            is_renamed = name != field.name
            report_rows.append(
                (
                    file.name,
                    field.name,
                    position,
                    source_type,
                    declared_type,
                    status,
                    is_renamed,
                )
            )
        source_columns = {name.lower() for name in file.schema.names}
        for name in (name for name in declared_types if name not in source_columns):
            report_rows.append(
                (file.name, name, None, None, declared_types[name], "missing", False)
            )
    return create_metadata_df(landing.spark, report_rows, _REPORT_SCHEMA)
