"""Ingestion of monthly files into bronze.

Every load discovers its files and validates their schemas before writing. Each input split
already belongs to a single period, so rows are written without a shuffle. Rows that match an
erasure request are filtered out.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_seconds

from tierwell.datasets.dataset import Dataset
from tierwell.errors import InvalidArgumentError, UnexpectedColumnError
from tierwell.operators.changes import diff_rows
from tierwell.operators.conform import (
    BAD_COLUMNS,
    conform,
    conform_text,
    resolve_load_timestamp,
    with_load_timestamp,
    unreadable_text,
)
from tierwell.periods import (
    PERIOD_COLUMNS,
    LOAD_TIMESTAMP_COLUMN,
    Period,
    Periods,
    in_periods,
    parse_periods,
    collect_periods,
)
from tierwell.plans.lake import Lake
from tierwell.plans.merging import upsert
from tierwell.session import create_metadata_df
from tierwell.sources.monthly import Layout, MonthlySource
from tierwell.sources.uploads import find_uploaded_periods
from tierwell.tables.table import Table, cluster_by_period

log = logging.getLogger(__name__)


def build_bronze_rows(
    dataset: Dataset,
    layouts: Sequence[Layout],
    loaded_at: datetime | None = None,
    target_types: Mapping[str, str] | None = None,
    allow_new_columns: bool = False,
    conform_layout: Callable[[DataFrame, Mapping[str, str], str], DataFrame] = conform,
) -> DataFrame:
    """Conform each layout, union them by column name and add the load timestamp.

    An undeclared column is accepted if the target table has it (``target_types``) or, without
    a target, if all files have it. Any other column requires ``allow_new_columns``. Accepted
    columns that are missing from a file are filled with null.
    """
    dfs = [
        conform_layout(layout.rows, dataset.types, layout.origin) for layout in layouts
    ]
    if target_types is None:
        allowed_columns = set.intersection(*(set(df.columns) for df in dfs))
    else:
        allowed_columns = set(target_types)
        base_columns = dataset.bronze_columns
        extra_types = {
            name: dtype
            for name, dtype in target_types.items()
            if name not in base_columns
        }
        dfs = [_conform_with_extra_columns(df, dataset, extra_types) for df in dfs]
    for layout, df in zip(layouts, dfs, strict=True):
        if not allow_new_columns and (
            new_columns := sorted(set(df.columns) - allowed_columns)
        ):
            raise UnexpectedColumnError(
                f"column {', '.join(new_columns)} of {layout.origin} is new to bronze"
            )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return with_load_timestamp(combined_df, loaded_at)


def _conform_with_extra_columns(
    df: DataFrame, dataset: Dataset, extra_types: Mapping[str, str]
) -> DataFrame:
    if not extra_types:
        return df
    missing_columns = {
        name: lit(None).cast(extra_types[name])
        for name in extra_types
        if name not in df.columns
    }
    return conform(df.withColumns(missing_columns), {**dataset.types, **extra_types})


@contextmanager
def _track_loaded_files(
    lake: Lake, source: MonthlySource, periods: Sequence[Period] | None = None
) -> Iterator[None]:
    """Capture source file fingerprints before a load and record them once it succeeds."""
    fingerprints = source.marks(periods)
    yield
    lake.loaded_files.update(
        fingerprints, forget=lake.loaded_files.read() if periods is None else periods
    )


def load_full(
    lake: Lake,
    source: MonthlySource,
    loaded_at: datetime | None = None,
    allow_new_columns: bool = False,
) -> None:
    """Overwrite bronze with all monthly files, dropping periods that no longer have a file."""
    df = build_bronze_rows(
        lake.dataset, source.scan(), loaded_at, None, allow_new_columns
    )
    with _track_loaded_files(lake, source):
        lake.bronze.replace_all(df.filter(~lake.is_withdrawn()))
    log.info("Rebuilt %s", lake.bronze.identifier)


def load_periods(
    lake: Lake,
    source: MonthlySource,
    periods: Periods | None,
    loaded_at: datetime | None = None,
    allow_new_columns: bool = False,
) -> list[Period]:
    """Overwrite ``periods`` from their files and return them. An empty file clears its period."""
    periods = parse_periods(periods)
    target_types = lake.bronze.types()
    df = build_bronze_rows(
        lake.dataset, source.scan(periods), loaded_at, target_types, allow_new_columns
    )
    with _track_loaded_files(lake, source, periods):
        lake.bronze.replace_periods(
            df.filter(~lake.is_withdrawn()), periods, allow_new_columns
        )
    log.info("Replaced %s in %s", ", ".join(map(str, periods)), lake.bronze.identifier)
    return periods


def append_files(
    lake: Lake,
    source: MonthlySource,
    periods: Periods | None = None,
    loaded_at: datetime | None = None,
) -> None:
    """Append files for ``periods`` (default: all) to bronze. Load timestamps distinguish loads."""
    periods = None if periods is None else parse_periods(periods)
    df = build_bronze_rows(
        lake.dataset, source.scan(periods), loaded_at, lake.bronze.types()
    )
    with _track_loaded_files(lake, source, periods or source.periods()):
        lake.bronze.append(df.filter(~lake.is_withdrawn()))


def merge_files(
    lake: Lake,
    source: MonthlySource,
    periods: Periods,
    loaded_at: datetime | None = None,
) -> None:
    """Upsert the files for ``periods`` into bronze on the dataset's match key."""
    if not lake.dataset.match_key:
        raise InvalidArgumentError(
            f"dataset {lake.dataset.name} has no match key to merge on"
        )
    periods = parse_periods(periods)
    incoming = build_bronze_rows(
        lake.dataset, source.scan(periods), loaded_at, lake.bronze.types()
    )
    with _track_loaded_files(lake, source, periods):
        upsert(
            lake.bronze, incoming.filter(~lake.is_withdrawn()), lake.dataset.match_key
        )


def load_full_in_batches(
    lake: Lake, source: MonthlySource, loaded_at: datetime, periods_per_step: int = 12
) -> list[Period]:
    """Run a full load, committing periods in batches so that a failure loses only one batch.

    A rerun with the same ``loaded_at`` skips each period whose rows all have that timestamp and
    whose row count matches its file. Progress is inferred from the table, with no separate
    checkpoint. Returns the periods written or cleared by this attempt.
    """
    if periods_per_step < 1:
        raise InvalidArgumentError("a step must hold at least one period")
    table = lake.bronze
    df = build_bronze_rows(lake.dataset, source.scan(), loaded_at).filter(
        ~lake.is_withdrawn()
    )
    if table.has_columns_of(df):
        load_columns = (*PERIOD_COLUMNS, LOAD_TIMESTAMP_COLUMN)
        pending = collect_periods(
            diff_rows(table.read().select(*load_columns), df.select(*load_columns))
        )
    else:
        pending = source.periods()
    for start in range(0, len(pending), periods_per_step):
        batch_periods = pending[start : start + periods_per_step]
        batch_df = df.filter(in_periods(batch_periods))
        with _track_loaded_files(lake, source, batch_periods):
            if table.has_columns_of(df):
                table.replace_periods(batch_df, batch_periods)
            else:
                table.replace_all(batch_df)
        log.info(
            "Committed %s to %s in %s",
            batch_periods[0],
            batch_periods[-1],
            table.identifier,
        )
    return pending


def load_text(
    lake: Lake,
    source: MonthlySource,
    periods: Periods,
    loaded_at: datetime | None = None,
) -> None:
    """Overwrite periods from files of string values, setting unparseable values to null.

    Adds ``bad_columns`` to bronze, listing the columns that failed to parse in each row. The raw
    text of those rows is saved first, so no value is lost if the job is interrupted.
    """
    periods = parse_periods(periods)
    dataset = lake.dataset
    layouts = source.scan(periods)
    target_types = lake.bronze.types()
    target_types = target_types and {**target_types, BAD_COLUMNS: "string"}
    parsed_df = build_bronze_rows(
        dataset, layouts, loaded_at, target_types, conform_layout=conform_text
    )
    malformed_df = build_bronze_rows(
        dataset, layouts, loaded_at, conform_layout=unreadable_text
    )
    lake.unreadable.replace_periods(cluster_by_period(malformed_df), periods)
    with _track_loaded_files(lake, source, periods):
        lake.bronze.replace_periods(
            parsed_df.filter(~lake.is_withdrawn()), periods, widen=True
        )


def load_new_uploads(
    lake: Lake,
    source: MonthlySource,
    uploads_df: DataFrame,
    loaded_at: datetime | None = None,
    since: datetime | None = None,
) -> list[Period]:
    """Reload the periods uploaded since the previous call, and return them.

    The first call starts at ``since`` if given, otherwise at the beginning of the upload log. The
    high-water mark advances only after a successful load, so the next call retries a failed one.
    Nothing is written if no periods are pending.
    """
    load_ts = resolve_load_timestamp(loaded_at)
    watermark_table = Table(lake.namespace, f"{lake.bronze.name}_upload_positions")
    if watermark_table.exists():
        (seconds,) = (
            watermark_table.read()
            .agg(unix_seconds(F.max(LOAD_TIMESTAMP_COLUMN)))
            .first()
        )
        since = datetime.fromtimestamp(seconds, UTC)
    pending = find_uploaded_periods(
        uploads_df,
        lake.dataset.naming,
        since and resolve_load_timestamp(since),
        load_ts,
    )
    if pending:
        load_periods(lake, source, pending, load_ts)
        watermark_table.append(
            create_metadata_df(
                lake.spark, [(load_ts,)], f"{LOAD_TIMESTAMP_COLUMN} timestamp"
            )
        )
    return pending
