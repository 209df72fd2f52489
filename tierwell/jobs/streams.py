"""Jobs that replay the extracts as streams.

Files arrive in a landing folder in batches. After each batch the queries are recreated, resume
from their checkpoints, process the available files and stop, just as a scheduled job would.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierwell.analytics.trips import filter_valid_trips
from tierwell.datasets.taxi import SILVER_TYPES, TAXI, TRIP_KEY
from tierwell.jobs.inputs import FIRST_LOAD_TIME, Workspace
from tierwell.jobs.summaries import summarize_loads
from tierwell.periods import PERIOD_COLUMNS
from tierwell.session import run_in_parallel
from tierwell.streaming import layers, trips
from tierwell.streaming.cutoff import DailyCutoff
from tierwell.streaming.sinks import Writers, run_available_now
from tierwell.tables.table import SectionedTable

NUM_ARRIVAL_BATCHES = 2


def replay(
    workspace: Workspace,
    build_writers: Callable[..., Writers],
    *extract_names: str,
    keeps_state: bool = False,
) -> None:
    """Replay each extract as a bronze stream, running the writers to completion after each batch."""
    spark = workspace.spark
    state_partitions = spark.sparkContext.defaultParallelism if keeps_state else None
    sources = [(workspace.extract(name), workspace.landing()) for name in extract_names]
    next_batch_tasks = [
        partial(next, extract.replay(landing, NUM_ARRIVAL_BATCHES), None)
        for extract, landing in sources
    ]
    while None not in run_in_parallel(spark, *next_batch_tasks):
        streams = (
            layers.read_bronze_stream(
                TAXI, landing, extract.file_schema, FIRST_LOAD_TIME
            )
            for extract, landing in sources
        )
        run_available_now(
            spark,
            build_writers(*streams),
            f"{workspace.root}/checkpoints",
            state_partitions,
        )


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append files with two different schemas to bronze as they arrive, each exactly once."""
    workspace = Workspace(spark, data_dir)

    def build_writers(initial_df: DataFrame, retyped_df: DataFrame) -> Writers:
        return layers.ingest(workspace.lake, initial_df.unionByName(retyped_df))

    replay(workspace, build_writers, "trips", "trips_retyped")
    return workspace.lake.bronze.read().select(TAXI.bronze_columns)


def stream_silver_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each incoming row to silver or to the quarantine table."""
    workspace = Workspace(spark, data_dir)
    replay(workspace, partial(layers.curate, workspace.lake), "trips")
    return workspace.lake.silver.read().select(*SILVER_TYPES)


def stream_period_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the latest delivery of each month, even when deliveries arrive out of order."""
    workspace = Workspace(spark, data_dir)
    landing = workspace.landing()
    initial = workspace.extract("trips")
    resent = workspace.extract("trips_resent")
    batch_iterators = initial.replay(
        landing.delivery(1), NUM_ARRIVAL_BATCHES
    ), resent.replay(landing.delivery(2), NUM_ARRIVAL_BATCHES)
    for _ in zip(*batch_iterators, strict=True):
        bronze_df = layers.read_bronze_stream(
            TAXI, landing, initial.file_schema, FIRST_LOAD_TIME, by_delivery=True
        )
        writers = layers.keep_latest_delivery(workspace.lake.bronze, bronze_df)
        run_available_now(spark, writers, f"{workspace.root}/checkpoints")
    return summarize_loads(workspace.lake.bronze.read(), by="delivery")


def stream_gold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a table of the three business metrics as trips arrive."""
    workspace = Workspace(spark, data_dir)
    table = SectionedTable(workspace.namespace, "gold_live_metrics", "metric")

    def build_writers(bronze_df: DataFrame) -> Writers:
        return trips.business_metrics(table, filter_valid_trips(bronze_df))

    replay(workspace, build_writers, "trips", keeps_state=True)
    return table.read().select("metric", "bucket", "trip_count", "metric_value")


def stream_zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand per zone and hourly window, updating windows when late trips arrive."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("gold_zone_hours")

    def build_writers(bronze_df: DataFrame) -> Writers:
        return trips.zone_hourly_demand(table, filter_valid_trips(bronze_df))

    replay(workspace, build_writers, "trips", keeps_state=True)
    return table.read().drop(*PERIOD_COLUMNS)


def stream_deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid records, regardless of how late their duplicates arrive."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("distinct_trips")
    replay(
        workspace,
        lambda bronze_df: trips.distinct_records(table, TAXI.silver.valid(bronze_df)),
        "trips",
    )
    return table.read().select(*TAXI.types)


def stream_refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming refunds to their charges, regardless of arrival order."""
    workspace = Workspace(spark, data_dir)
    matches, charges, refunds = map(
        workspace.table, ("refund_matches", "charges", "refunds")
    )
    match_refunds = partial(trips.refund_matches, matches, charges, refunds)
    replay(
        workspace,
        lambda bronze_df: match_refunds(filter_valid_trips(bronze_df)),
        "trips",
    )
    return matches.read().select(*TRIP_KEY, "refunded_amount")


def stream_late_trip_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize days after a three-day grace period, divert late trips and list files to reload."""
    workspace = Workspace(spark, data_dir)
    cutoff = DailyCutoff(workspace.namespace, grace_days=3)
    replay(
        workspace,
        lambda bronze_df: cutoff.writers(TAXI.silver.curate(bronze_df)),
        "trips",
    )
    return cutoff.report()
