"""Idempotent upserts and deduplicating appends for period tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, unix_date

from tierwell.operators.changes import semi_join_by_hash, diff_rows
from tierwell.operators.joins import null_safe_anti_join
from tierwell.operators.sampling import position_hash
from tierwell.periods import (
    PERIOD_COLUMNS,
    Period,
    in_periods,
    period_index,
    collect_periods,
)
from tierwell.tables.table import PeriodTable, cluster_by_period

# Date column of tables that track previously seen rows. It falls within the row's period.
DAY_COLUMN = "day"


def upsert(
    table: PeriodTable,
    incoming: DataFrame,
    keys: Sequence[str],
    keys_repeat: bool = True,
) -> None:
    """Insert all incoming rows, replacing any existing rows with the same period and key.

    Only periods with incoming rows are read and rewritten. Incoming rows keep their
    partitioning; only their keys are shuffled.
    """
    table.create(incoming.schema)
    affected_periods = collect_periods(incoming)
    salt = position_hash() if keys_repeat else None

    def merge_incoming(existing_df: DataFrame) -> DataFrame:
        unmatched_df = null_safe_anti_join(
            existing_df, incoming, [*PERIOD_COLUMNS, *keys], salt
        )
        return cluster_by_period(unmatched_df).unionByName(incoming)

    table.rewrite_periods(affected_periods, merge_incoming)


def append_sorted_by_day(table: PeriodTable, df: DataFrame) -> None:
    """Append rows sorted by day, so that Parquet statistics enable data skipping by day."""
    table.append(df.sortWithinPartitions(*PERIOD_COLUMNS, DAY_COLUMN))


def read_matching_days(table: PeriodTable, incoming: DataFrame) -> DataFrame:
    """Read existing rows for the days in ``incoming``. Collects at most one value per day."""
    period_days = (
        incoming.groupBy(period_index())
        .agg(collect_set(unix_date(DAY_COLUMN)))
        .collect()
    )
    existing_df = _read_stored_rows(
        table, incoming, [Period.from_index(index) for index, _ in period_days]
    )
    dates = ", ".join(
        f"date_from_unix_date({day})" for _, days in period_days for day in days
    )
    return existing_df.filter(f"{DAY_COLUMN} IN ({dates or 'NULL'})").select(
        incoming.columns
    )


def read_duplicate_candidates(table: PeriodTable, incoming: DataFrame) -> DataFrame:
    """Read existing rows that may duplicate an incoming row, filtering them before any shuffle."""
    existing_df = read_matching_days(table, incoming)
    return semi_join_by_hash(
        existing_df, incoming.filter(in_periods(table.periods())), incoming.columns
    )


def append_unseen(table: PeriodTable, incoming: DataFrame) -> None:
    """Deduplicate the incoming rows and append those not already in the table."""
    diff_df = diff_rows(read_duplicate_candidates(table, incoming), incoming)
    append_sorted_by_day(
        table,
        cluster_by_period(diff_df.filter("old_copies = 0").select(incoming.columns)),
    )


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", lit(batch_id).cast("bigint"))


def append_batch(
    table: PeriodTable, incoming: DataFrame, batch_id: int, periods: Sequence[Period]
) -> None:
    """Append a micro-batch covering ``periods``, tagged with a single stream's ``batch_id``.

    If an earlier attempt at the same batch already wrote rows, the periods are rewritten
    without them. Otherwise existing files are left untouched, and the check is resolved from
    Parquet statistics without scanning rows.
    """
    batch_df = with_batch_id(incoming, batch_id)
    existing_df = _read_stored_rows(table, batch_df, periods)
    is_same_batch = col("batch_id") == batch_id
    if existing_df.filter(is_same_batch).count():
        table.rewrite_periods(
            periods, lambda df: df.filter(~is_same_batch).unionByName(batch_df)
        )
    else:
        table.append(batch_df)


def _read_stored_rows(
    table: PeriodTable, template_df: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Read ``periods`` after creating the table if needed and recovering interrupted writes."""
    table.create(template_df.schema)
    table.recover(periods)
    return table.read(periods)
