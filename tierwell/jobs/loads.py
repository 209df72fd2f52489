"""Bronze ingestion, rollback and archival jobs."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tierwell.analytics.business import MAY
from tierwell.datasets.taxi import TAXI
from tierwell.errors import UnexpectedColumnError
from tierwell.jobs.inputs import (
    EMPTIED_PERIOD,
    FIRST_LOAD_TIME,
    RELOADED_PERIODS,
    SECOND_LOAD_TIME,
    THIRD_LOAD_TIME,
    Workspace,
    read_bronze,
    read_table,
)
from tierwell.jobs.summaries import union_with_labels, summarize_loads
from tierwell.operators.changes import deduplicate_keep_earliest
from tierwell.operators.conform import BAD_COLUMNS
from tierwell.periods import PERIOD_COLUMNS, LOAD_TIMESTAMP_COLUMN, parse_periods
from tierwell.plans import bronze
from tierwell.plans.overlapping import ConcurrentLoads
from tierwell.plans.undo import ReversibleLoads
from tierwell.plans.upkeep import archive_old_periods, move_periods
from tierwell.session import run_in_parallel
from tierwell.tables.namespace import Namespace
from tierwell.tables.scratch import materialize
from tierwell.tables.table import PeriodTable

log = logging.getLogger(__name__)

# Two reloads that overlap by one month; the second includes a faulty file.
EARLIER_RELOAD_PERIODS = parse_periods(["2023-01", "2023-05"])
LATER_RELOAD_PERIODS = parse_periods(["2023-03", "2023-05", "2023-06"])


def _union_load_summaries(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    return union_with_labels(
        label_column, {label: summarize_loads(df) for label, df in dfs_by_label.items()}
    )


def bronze_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an existing bronze table from a landing folder with two file schemas."""
    workspace = Workspace(spark, data_dir)
    create_landing = partial(workspace.landing, "trips", "trips_retyped")
    landing, _ = run_in_parallel(
        spark, create_landing, partial(workspace.seed_bronze, "trips_resent")
    )
    bronze.load_full(
        workspace.lake, landing, SECOND_LOAD_TIME + timedelta(milliseconds=750)
    )
    return workspace.lake.bronze.read().select(TAXI.bronze_columns)


def bronze_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite or add three monthly partitions from resent files, leaving the others untouched."""
    workspace = Workspace(spark, data_dir)
    landing = workspace.seed_and_resend(RELOADED_PERIODS)
    bronze.load_periods(workspace.lake, landing, RELOADED_PERIODS, SECOND_LOAD_TIME)
    return workspace.lake.bronze.read().select(TAXI.bronze_columns)


def bronze_backfill_edge_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, in one load, an empty month, a month listed twice and one with another schema."""
    workspace = Workspace(spark, data_dir)
    periods = ["2023-05", EMPTIED_PERIOD, "2024-05", "2023-05"]
    create_landing = partial(
        workspace.landing,
        "trips_resent",
        "trips_retyped",
        expected=parse_periods(periods),
    )
    landing, _ = run_in_parallel(spark, create_landing, workspace.seed_bronze)
    bronze.load_periods(workspace.lake, landing, periods, SECOND_LOAD_TIME)
    return summarize_loads(workspace.lake.bronze.read())


def bronze_append_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three deliveries; the last adds to an existing month without overwriting it."""
    workspace = Workspace(spark, data_dir)
    may_periods = parse_periods(["2023-05"])
    initial_landing, retyped_landing, resent_landing = run_in_parallel(
        spark,
        partial(workspace.landing, "trips"),
        partial(workspace.landing, "trips_retyped"),
        partial(workspace.landing, "trips_resent", expected=may_periods),
    )
    bronze.append_files(workspace.lake, initial_landing, loaded_at=FIRST_LOAD_TIME)
    bronze.append_files(workspace.lake, retyped_landing, loaded_at=SECOND_LOAD_TIME)
    bronze.append_files(workspace.lake, resent_landing, may_periods, THIRD_LOAD_TIME)
    return summarize_loads(workspace.lake.bronze.read())


def conform_keep_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform files with the newest schema to bronze, preserving their extra fee column."""
    return read_bronze(spark, data_dir, "trips_extended")


def bronze_load_new_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the months that the upload log shows as resent. The second run is a no-op."""
    workspace = Workspace(spark, data_dir)
    workspace.seed_bronze()
    resent_extract = workspace.extract("trips_resent")
    uploads_df = read_table(spark, data_dir, "landing_files").filter(
        col("held_in") == resent_extract.name
    )
    for _ in range(2):
        bronze.load_new_uploads(
            workspace.lake,
            resent_extract,
            uploads_df,
            SECOND_LOAD_TIME,
            since=FIRST_LOAD_TIME,
        )
    return summarize_loads(workspace.lake.bronze.read())


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the bronze schema to add a new fee column, then load files that still lack it."""
    workspace = Workspace(spark, data_dir)
    extended_landing, retyped_landing, _ = run_in_parallel(
        spark,
        partial(workspace.landing, "trips_extended"),
        partial(workspace.landing, "trips_retyped"),
        workspace.seed_bronze,
    )
    for landing, loaded_at in (
        (extended_landing, SECOND_LOAD_TIME),
        (retyped_landing, THIRD_LOAD_TIME),
    ):
        load = partial(
            bronze.load_periods, workspace.lake, landing, landing.periods(), loaded_at
        )
        try:
            load()
        except UnexpectedColumnError as exc:
            log.info("Refused because %s; loading again with new columns allowed", exc)
            load(allow_new_columns=True)
    fee = col("cbd_congestion_fee")
    fee_aggs = count(fee).alias("fee_rows"), F.sum(fee).alias("fee_sum")
    return summarize_loads(workspace.lake.bronze.read(), *fee_aggs)


def bronze_text_load_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load months delivered as text, reporting unparseable values instead of failing on them."""
    workspace = Workspace(spark, data_dir)
    landing = workspace.landing("trips_text")
    bronze.load_text(workspace.lake, landing, landing.periods(), FIRST_LOAD_TIME)
    return workspace.lake.bronze.read().select(*TAXI.bronze_columns, BAD_COLUMNS)


def bronze_merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three months of resent trips, preserving existing trips that have no match."""
    workspace = Workspace(spark, data_dir)
    landing = workspace.seed_and_resend(RELOADED_PERIODS)
    bronze.merge_files(workspace.lake, landing, RELOADED_PERIODS, SECOND_LOAD_TIME)
    return workspace.lake.bronze.read().select(TAXI.bronze_columns)


def bronze_rollback_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload twice, roll back the second load, and summarize bronze before and after the rollback."""
    workspace = Workspace(spark, data_dir)
    landing = workspace.seed_and_resend(EARLIER_RELOAD_PERIODS + LATER_RELOAD_PERIODS)
    loader = ReversibleLoads(workspace.lake)
    loader.load_periods(landing, EARLIER_RELOAD_PERIODS, SECOND_LOAD_TIME)
    loader.load_periods(landing, LATER_RELOAD_PERIODS, THIRD_LOAD_TIME)
    before_df = materialize(
        summarize_loads(workspace.lake.bronze.read()), f"{workspace.root}/before_undo"
    )
    loader.undo_last()
    after_df = summarize_loads(workspace.lake.bronze.read())
    return union_with_labels(
        "stage", {"before_undo": before_df, "after_undo": after_df}
    )


def bronze_concurrent_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two overlapping reloads concurrently and summarize three read snapshots.

    The reads start while both loads are staged but unpublished, after the load with the later
    timestamp is published first, and after both are published. All three are evaluated at the end.
    """
    workspace = Workspace(spark, data_dir)
    loader = ConcurrentLoads(workspace.lake)
    initial_extract = workspace.extract("trips")
    landing, _ = run_in_parallel(
        spark,
        partial(
            workspace.landing,
            "trips_resent",
            expected=EARLIER_RELOAD_PERIODS + LATER_RELOAD_PERIODS,
        ),
        lambda: loader.load_periods(
            initial_extract, initial_extract.periods(), FIRST_LOAD_TIME
        ),
    )
    earlier_load, later_load = run_in_parallel(
        spark,
        partial(loader.stage, landing, EARLIER_RELOAD_PERIODS, SECOND_LOAD_TIME),
        partial(loader.stage, landing, LATER_RELOAD_PERIODS, THIRD_LOAD_TIME),
    )
    snapshots = {"while_loading": workspace.lake.bronze.read()}
    loader.publish(later_load)
    snapshots["after_later_load"] = workspace.lake.bronze.read()
    loader.publish(earlier_load)
    snapshots["after_both_loads"] = workspace.lake.bronze.read()
    return _union_load_summaries("stage", snapshots)


def _load_and_archive(
    spark: SparkSession, data_dir: str
) -> tuple[PeriodTable, PeriodTable]:
    workspace = Workspace(spark, data_dir)
    workspace.seed_bronze()
    table = workspace.lake.bronze
    archive_namespace = Namespace(
        spark, f"{workspace.namespace.name}_archive", f"{workspace.root}/archive"
    )
    archive = PeriodTable(archive_namespace, table.name, padded=True)
    archive.create(table.read().schema)
    archive_old_periods(table, archive, keep_months=12)
    return table, archive


def _summarize_storage_locations(table: PeriodTable, archive: PeriodTable) -> DataFrame:
    summary_df = _union_load_summaries(
        "stored_in", {"bronze": table.read(), "archive": archive.read()}
    )
    return summary_df.select(
        *PERIOD_COLUMNS, "stored_in", LOAD_TIMESTAMP_COLUMN, "row_count", "amount_sum"
    )


def bronze_retention_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain 12 months in bronze, archive older ones, and report where each month is stored."""
    return _summarize_storage_locations(*_load_and_archive(spark, data_dir))


def bronze_restore_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore archived May partitions, which the hourly passenger metric needs for every year."""
    table, archive = _load_and_archive(spark, data_dir)
    if may_periods := [period for period in archive.periods() if period.month == MAY]:
        move_periods(archive, table, may_periods)
    return _summarize_storage_locations(table, archive)


def bronze_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated records, keeping each in its earliest month with its occurrence count."""
    table = Workspace(spark, data_dir).table("bronze_taxi_distinct", padded=True)
    deduplicated_df = deduplicate_keep_earliest(
        read_bronze(spark, data_dir), list(TAXI.types)
    )
    table.replace_all(deduplicated_df)
    return table.read().select(deduplicated_df.columns)
