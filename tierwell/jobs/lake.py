"""End-to-end pipeline runs across the bronze, silver and gold layers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, zeroifnull

from tierwell.datasets.lineitem import LINEITEM, MONTHLY_LINES_VIEW
from tierwell.datasets.taxi import DROPOFF, PICKUP, TAXI
from tierwell.functions.money import sum_to_cent
from tierwell.jobs.inputs import (
    FIRST_LOAD_TIME,
    RELOADED_PERIODS,
    SECOND_LOAD_TIME,
    Workspace,
    read_table,
)
from tierwell.jobs.summaries import union_with_labels, union_gold_views
from tierwell.operators.rules import Rule
from tierwell.periods import PERIOD_COLUMNS, LOAD_TIMESTAMP_COLUMN, in_periods
from tierwell.plans import bronze
from tierwell.plans.erasure import erase
from tierwell.plans.lake import Lake
from tierwell.plans.run import INCREMENTAL, resume_lake, run_lake
from tierwell.plans.status import period_status
from tierwell.sources.extract import FILE_COLUMN, Extract
from tierwell.tables.scratch import materialize

WITHDRAWN_TRIPS_PREDICATE = (
    f"vendorid = 1 AND date({PICKUP}) BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'"
)


def lake_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake from a landing folder with two file schemas, and read both gold views."""
    workspace = Workspace(spark, data_dir)
    landing = workspace.landing("trips", "trips_retyped")
    return union_gold_views(
        run_lake(TAXI, landing.path, workspace.namespace, loaded_at=FIRST_LOAD_TIME)
    )


def lake_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace three months of a loaded lake with their resent files, and read both gold views."""
    workspace = Workspace(spark, data_dir)
    landing = workspace.seed_and_resend(RELOADED_PERIODS, with_silver=True)
    return union_gold_views(
        run_lake(
            TAXI,
            landing.path,
            workspace.namespace,
            INCREMENTAL,
            RELOADED_PERIODS,
            SECOND_LOAD_TIME,
        )
    )


def lake_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables and views created by a full run, with their columns and row counts."""
    workspace = Workspace(spark, data_dir)
    run_lake(
        TAXI,
        workspace.landing("trips").path,
        workspace.namespace,
        loaded_at=FIRST_LOAD_TIME,
    )
    return workspace.namespace.inventory()


def lake_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a run interrupted after the bronze load, and flag which silver months were stale."""
    workspace = Workspace(spark, data_dir)
    landing = workspace.seed_and_resend(RELOADED_PERIODS, with_silver=True)
    bronze.load_periods(workspace.lake, landing, RELOADED_PERIODS, SECOND_LOAD_TIME)
    stale_periods = resume_lake(workspace.lake)
    return (
        workspace.lake.silver.read()
        .groupBy(*PERIOD_COLUMNS, LOAD_TIMESTAMP_COLUMN)
        .agg(count("*").alias("trip_count"), F.sum("total_amount").alias("revenue"))
        .withColumn("was_behind", in_periods(stale_periods))
    )


def lake_rule_change_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run incrementally with modified rules, then the defaults; each change rebuilds all of silver."""
    workspace = Workspace(spark, data_dir)
    landing = workspace.seed_and_resend(RELOADED_PERIODS, with_silver=True)
    rules = [rule for rule in TAXI.silver.rules if rule.column != "passenger_count"]
    rules.append(Rule("no_duration", DROPOFF, lambda dropoff: dropoff > col(PICKUP)))
    modified_dataset = replace(TAXI, silver=replace(TAXI.silver, rules=rules))
    stage_summaries = {}
    for stage, dataset in (("changed", modified_dataset), ("restored", TAXI)):
        run_lake(
            dataset,
            landing.path,
            workspace.namespace,
            INCREMENTAL,
            RELOADED_PERIODS,
            SECOND_LOAD_TIME,
        )
        grouped_trips = workspace.lake.silver.read().groupBy(
            *PERIOD_COLUMNS, LOAD_TIMESTAMP_COLUMN
        )
        stage_summaries[stage] = materialize(
            grouped_trips.agg(
                count("*").alias("trip_count"),
                sum_to_cent("total_amount").alias("revenue"),
                avg("passenger_count").alias("mean_passengers"),
            )
        )
    return union_with_labels("stage", stage_summaries)


def lake_erase_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete a vendor's withdrawn trips from every layer; a later reload also excludes them."""
    workspace = Workspace(spark, data_dir)
    landing = workspace.seed_and_resend(RELOADED_PERIODS, with_silver=True)
    workspace.lake.publish_views()
    erase(workspace.lake, WITHDRAWN_TRIPS_PREDICATE)
    after_erasure_df = materialize(_summarize_layers(workspace.lake))
    run_lake(
        TAXI,
        landing.path,
        workspace.namespace,
        INCREMENTAL,
        RELOADED_PERIODS,
        SECOND_LOAD_TIME,
    )
    return union_with_labels(
        "stage",
        {"erased": after_erasure_df, "reloaded": _summarize_layers(workspace.lake)},
    )


def _summarize_layers(lake: Lake) -> DataFrame:
    group_keys = [
        col("year").cast("int"),
        col("month").cast("int"),
        LOAD_TIMESTAMP_COLUMN,
    ]
    bronze_summary_df = (
        lake.bronze.read().groupBy(*group_keys).agg(count("*").alias("bronze_rows"))
    )
    silver_aggs = count("*").alias("silver_rows"), sum_to_cent("total_amount").alias(
        "revenue"
    )
    silver_summary_df = lake.silver.read().groupBy(*group_keys).agg(*silver_aggs)
    joined_df = bronze_summary_df.join(
        silver_summary_df, [*PERIOD_COLUMNS, LOAD_TIMESTAMP_COLUMN], "left"
    )
    return joined_df.withColumns(
        {name: zeroifnull(name) for name in ("silver_rows", "revenue")}
    )


def lake_period_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's next required step after loading only one resent file into bronze."""
    workspace = Workspace(spark, data_dir)
    landing = workspace.seed_and_resend(RELOADED_PERIODS[:1], with_silver=True)
    bronze.load_periods(workspace.lake, landing, RELOADED_PERIODS[:1], SECOND_LOAD_TIME)
    return period_status(workspace.lake, landing)


def lineitem_layered_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same pipeline on order lines: a full load, then a reload of the latest month."""
    workspace = Workspace(spark, data_dir, LINEITEM)
    lineitem_df = read_table(spark, data_dir, "lineitem")
    extract_df = lineitem_df.withColumn(
        FILE_COLUMN, LINEITEM.naming.name_for_time(col("l_shipdate"))
    )
    landing = workspace.landing()
    Extract(extract_df.hint("rebalance", FILE_COLUMN), LINEITEM.naming).unpack(landing)
    run_lake(LINEITEM, landing.path, workspace.namespace, loaded_at=FIRST_LOAD_TIME)
    reload_periods = landing.periods()[-1:]
    views = run_lake(
        LINEITEM,
        landing.path,
        workspace.namespace,
        INCREMENTAL,
        reload_periods,
        SECOND_LOAD_TIME,
    )
    return views[MONTHLY_LINES_VIEW]
