"""Report each month's processing status, from the landing folder through to silver."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tierwell.functions.names import column
from tierwell.operators.changes import find_differing_periods
from tierwell.operators.conform import lowercase_names
from tierwell.periods import PERIOD_COLUMNS, Period, period_index
from tierwell.plans.lake import Lake
from tierwell.plans.silver import find_stale_periods
from tierwell.session import create_metadata_df
from tierwell.sources.monthly import MonthlySource

_STATUS_SCHEMA = (
    "year int, month int, file_rows bigint, bronze_rows bigint, silver_rows bigint,"
    " next_step string"
)


def period_status(lake: Lake, source: MonthlySource) -> DataFrame:
    """Return row counts and the next step for each period with rows in source, bronze or silver.

    ``next_step`` is ``load`` if the current version of the file is not in bronze, ``curate`` if
    silver is stale, ``find_file`` if the period exists only in the lake, so a full run would
    drop it, and ``none`` otherwise. A missing layer or folder is treated as empty.
    """
    source_periods = source.periods()
    dfs_by_layer = [[layout.rows for layout in source.scan()] if source_periods else []]
    dfs_by_layer += [
        [table.read()] if table.exists() else [] for table in (lake.bronze, lake.silver)
    ]
    layer_counts = [_count_rows_by_period(dfs) for dfs in dfs_by_layer]
    unloaded = _find_unloaded_periods(
        lake, source, source_periods, layer_counts[0], layer_counts[1]
    )
    stale = find_stale_periods(lake) if lake.bronze.exists() else []

    def get_next_step(period: Period) -> str:
        if period in unloaded:
            return "load"
        if period in stale:
            return "curate"
        return "none" if period in source_periods else "find_file"

    status_rows = (
        (
            period.year,
            period.month,
            *(counts.get(period, 0) for counts in layer_counts),
            get_next_step(period),
        )
        for period in sorted(set().union(*layer_counts))
    )
    return create_metadata_df(lake.spark, status_rows, _STATUS_SCHEMA)


def _count_rows_by_period(dfs: Sequence[DataFrame]) -> dict[Period, int]:
    """Count rows per period without reading any data columns."""
    if not dfs:
        return {}
    periods_df = reduce(DataFrame.union, (df.select(*PERIOD_COLUMNS) for df in dfs))
    counts = periods_df.groupBy(period_index()).count().collect()
    return {Period.from_index(index): count for index, count in counts}


def _find_unloaded_periods(
    lake: Lake,
    source: MonthlySource,
    source_periods: Sequence[Period],
    source_counts: dict[Period, int],
    bronze_counts: dict[Period, int],
) -> set[Period]:
    """Return periods whose file matches neither a recorded load or merge nor the bronze rows."""
    unchanged_files = dict(source.marks().items() & lake.loaded_files.read().items())
    candidates = [
        period
        for period in source_periods
        if period not in unchanged_files or period not in bronze_counts
    ]
    unloaded = {
        period
        for period in candidates
        if source_counts.get(period) != bronze_counts.get(period)
    }
    same_count_periods = [
        period
        for period in candidates
        if period in source_counts and period not in unloaded
    ]
    if not same_count_periods:
        return unloaded

    def align_schema(df: DataFrame) -> DataFrame:
        """Cast leniently, so a file that a load would reject does not fail the report."""
        df = lowercase_names(df)
        columns = (
            (column(name) if name in df.columns else lit(None))
            .try_cast(data_type)
            .alias(name)
            for name, data_type in lake.dataset.types.items()
        )
        return df.select(*columns, *PERIOD_COLUMNS)

    source_df = reduce(
        DataFrame.union,
        (align_schema(layout.rows) for layout in source.scan(same_count_periods)),
    )
    bronze_df = lake.bronze.read(same_count_periods)
    return unloaded.union(
        find_differing_periods(bronze_df, source_df, list(lake.dataset.types))
    )
