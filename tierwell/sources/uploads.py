"""The upload log of a landing folder: ``upload_id, file_name, uploaded_at, held_in``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when

from tierwell.functions.clock import to_utc_ntz
from tierwell.periods import FileNaming, Period, collect_periods
from tierwell.sources.extract import FILE_COLUMN, Extract


def find_uploaded_periods(
    uploads_df: DataFrame, naming: FileNaming, start: datetime | None, end: datetime
) -> list[Period]:
    """Return periods with a file uploaded in the interval ``(start, end]``. The log is in UTC."""
    file_name = col("file_name")
    uploaded_at = col("uploaded_at")
    recent_df = uploads_df.filter(
        naming.matches(file_name) & (uploaded_at <= to_utc_ntz(lit(end)))
    )
    if start is not None:
        recent_df = recent_df.filter(uploaded_at > to_utc_ntz(lit(start)))
    return collect_periods(recent_df.withColumns(naming.period_columns(file_name)))


def audit_uploads(
    uploads_df: DataFrame, naming: FileNaming, extracts: Sequence[Extract]
) -> DataFrame:
    """Classify each upload as current, superseded or ignored, and count its rows.

    The latest upload of a monthly file is current, with ties broken by the highest ``upload_id``.
    Row counts come from the extract named in ``held_in``.
    """
    file_name = col("file_name")
    latest_df = (
        uploads_df.filter(naming.matches(file_name))
        .groupBy("file_name")
        .agg(F.max(struct("uploaded_at", "upload_id"))["upload_id"].alias("current_id"))
    )
    extract_dfs = (
        extract.rows.select(
            lit(extract.name).alias("held_in"), col(FILE_COLUMN).alias("file_name")
        )
        for extract in extracts
    )
    row_counts_df = (
        reduce(DataFrame.union, extract_dfs).groupBy("held_in", "file_name").count()
    )
    is_monthly = col("current_id").isNotNull()
    period = when(
        is_monthly, concat_ws("-", *naming.period_columns(file_name).values())
    )
    status = (
        when(~is_monthly, "ignored")
        .when(col("upload_id") == col("current_id"), "current")
        .otherwise("superseded")
    )
    return (
        uploads_df.join(latest_df, "file_name", "left")
        .join(row_counts_df, ["held_in", "file_name"], "left")
        .select(
            "upload_id",
            "file_name",
            period.alias("period"),
            status.alias("status"),
            coalesce("count", lit(0)).alias("row_count"),
        )
    )
