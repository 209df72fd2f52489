"""Maintenance of period tables: compaction, retention and exports."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, pmod

from tierwell.errors import InvalidArgumentError, LakeError
from tierwell.operators.changes import diff_rows
from tierwell.operators.sampling import position_hash
from tierwell.periods import (
    PERIOD_COLUMNS,
    Period,
    Periods,
    parse_periods,
    lookup_by_period,
)
from tierwell.session import unsorted_writes
from tierwell.tables.table import PeriodTable

ROWS_PER_TASK = 5_000_000


def file_layout(table: PeriodTable, sum_columns: Sequence[str] = ()) -> DataFrame:
    """Return each period's row count, column sums, file count and maximum rows per file."""
    totals = [F.sum(name).alias(name) for name in sum_columns]
    rows_by_file = table.read().groupBy(*PERIOD_COLUMNS, "_metadata.file_name")
    return (
        rows_by_file.agg(count("*").alias("rows"), *totals)
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            F.sum("rows").alias("row_count"),
            *totals,
            count("*").alias("files"),
            F.max("rows").alias("largest_file_rows"),
        )
    )


def compact(table: PeriodTable, max_file_rows: int) -> list[Period]:
    """Rewrite the periods that have oversized files or too many files, and return them.

    A period that needs ``n`` files is hashed into ``n`` buckets by row position, so neither a
    large month nor many duplicate rows cause skew. A bucket that overflows adds a file, so the
    total stays below ``2n``. Periods already within that bound are skipped.
    """
    if max_file_rows < 1:
        raise InvalidArgumentError("a file must be allowed at least one row")
    table.finish_rewrite()
    bucket_counts, row_count = {}, 0
    for stats in file_layout(table).collect():
        required_files = math.ceil(stats.row_count / max_file_rows)
        if stats.files >= 2 * required_files or stats.largest_file_rows > max_file_rows:
            bucket_counts[Period(int(stats.year), int(stats.month))] = required_files
            row_count += stats.row_count
    if not bucket_counts:
        return []
    periods = sorted(bucket_counts)
    num_partitions = max(
        math.ceil(row_count / ROWS_PER_TASK),
        table.spark.sparkContext.defaultParallelism,
    )

    def repartition_by_bucket(df: DataFrame) -> DataFrame:
        df = df.withColumn(
            "_slot", pmod(position_hash(), lookup_by_period(bucket_counts))
        )
        return df.repartition(num_partitions, *PERIOD_COLUMNS, "_slot").drop("_slot")

    table.rewrite_periods(
        periods, arrange=repartition_by_bucket, max_file_rows=max_file_rows
    )
    return periods


def move_periods(
    source: PeriodTable, target: PeriodTable, periods: Periods
) -> list[Period]:
    """Move whole periods between tables, verifying row counts before dropping the originals.

    Periods missing from the source are skipped, so the move is idempotent.
    """
    periods = sorted(set(parse_periods(periods)) & set(source.periods()))
    if source.location == target.location:
        raise InvalidArgumentError(f"cannot move {source.identifier} onto itself")
    if not periods:
        return []
    df = source.read(periods)
    if target.exists():
        df = df.unionByName(target.read([]), allowMissingColumns=True)
    target.replace_periods(df, periods, widen=True)
    source_df, target_df = (
        table.read(periods).select(*PERIOD_COLUMNS) for table in (source, target)
    )
    if mismatch := diff_rows(source_df, target_df).first():
        raise LakeError(
            f"the copy of {mismatch.year}-{mismatch.month} in {target.name} is incomplete"
        )
    source.drop_periods(periods)
    return periods


def archive_old_periods(
    table: PeriodTable, archive: PeriodTable, keep_months: int = 12
) -> list[Period]:
    """Retain ``keep_months`` calendar months, ending at the latest period, and archive the rest."""
    if keep_months < 1:
        raise InvalidArgumentError("at least one month must be kept")
    periods = table.periods()
    expired = [
        period for period in periods if period.index <= periods[-1].index - keep_months
    ]
    return move_periods(table, archive, expired) if expired else []


def export_periods(
    table: PeriodTable, periods: Periods, output_path: object
) -> DataFrame:
    """Export periods to a new Parquet folder and read them back. Fails if the folder exists."""
    df = table.read(parse_periods(periods))
    with unsorted_writes(table.spark):
        df.write.partitionBy(*PERIOD_COLUMNS).parquet(str(output_path))
    return table.spark.read.schema(df.schema).parquet(str(output_path))
