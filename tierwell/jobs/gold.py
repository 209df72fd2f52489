"""Gold-layer business metrics, exposed as queries, views and materialized tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tierwell.analytics import business
from tierwell.analytics.trips import build_trip_mart, filter_valid_trips
from tierwell.datasets.taxi import (
    AMOUNT_VIEW,
    DAYPART_VIEW,
    DEMAND_BY_DAYPART,
    PASSENGERS_VIEW,
    TAXI,
)
from tierwell.jobs.inputs import (
    RELOADED_PERIODS,
    SECOND_LOAD_TIME,
    Workspace,
    read_extract,
    read_trips,
    read_zones,
)
from tierwell.jobs.summaries import union_gold_views
from tierwell.periods import LOAD_TIMESTAMP_COLUMN
from tierwell.plans.bronze import build_bronze_rows
from tierwell.plans.derived import DerivedTable
from tierwell.tables.table import Table

PREVIEW_ROWS = 20


def monthly_mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean amount billed per trip for each calendar month."""
    return business.mean_amount_by_month(read_trips(spark, data_dir))


def may_hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean passenger count by hour of day for May trips."""
    may_extract = read_extract(spark, data_dir).only_month(business.MAY)
    return business.mean_passengers_by_hour(
        filter_valid_trips(build_bronze_rows(TAXI, may_extract.scan()))
    )


def daypart_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and revenue by daypart."""
    return business.demand_by_daypart(read_trips(spark, data_dir))


def _build_published_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace(spark, data_dir)
    workspace.seed_silver()
    workspace.lake.publish_views()
    return workspace


def _reload_silver(workspace: Workspace) -> None:
    resent_df = workspace.silver_rows(
        "trips_resent", SECOND_LOAD_TIME, RELOADED_PERIODS
    )
    workspace.lake.silver.replace_periods(resent_df, RELOADED_PERIODS)


def gold_monthly_amount_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of mean amounts per month and load, then read it after a reload."""
    workspace = _build_published_workspace(spark, data_dir)
    _reload_silver(workspace)
    return workspace.namespace.read(AMOUNT_VIEW)


def gold_may_passengers_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of May's mean passengers per hour and load, then read it after a reload."""
    workspace = _build_published_workspace(spark, data_dir)
    _reload_silver(workspace)
    return workspace.namespace.read(PASSENGERS_VIEW)


def gold_daypart_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish demand by daypart as a third view, then read it after a reload."""
    workspace = _build_published_workspace(spark, data_dir)
    workspace.lake.publish_views({DAYPART_VIEW: DEMAND_BY_DAYPART})
    _reload_silver(workspace)
    return workspace.namespace.read(DAYPART_VIEW)


def gold_view_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of each published view as a post-run sanity check."""
    views_df = union_gold_views(
        _build_published_workspace(spark, data_dir).lake.views()
    )
    row_number = F.row_number().over(
        Window.partitionBy("view_name").orderBy("bucket", LOAD_TIMESTAMP_COLUMN)
    )
    numbered_df = views_df.select(
        "view_name", row_number.alias("row_position"), *views_df.columns[1:]
    )
    return numbered_df.filter(col("row_position") <= PREVIEW_ROWS)


def _rounded_hourly_totals(trips: DataFrame) -> DataFrame:
    return business.aggregate_hourly_totals(trips).withColumn(
        "revenue", F.round("revenue", 2)
    )


def gold_incremental_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize totals per month and hour, then refresh only the months affected by a reload."""
    workspace = Workspace(spark, data_dir)
    workspace.seed_silver()
    totals_table = DerivedTable(
        workspace.table("gold_hourly_totals"), _rounded_hourly_totals, shrinks=True
    )
    totals_table.rebuild(workspace.lake.silver.read())
    _reload_silver(workspace)
    refreshed_df = totals_table.refresh(workspace.lake.silver.read(), RELOADED_PERIODS)
    return refreshed_df.select(
        "year", "month", "num_horas", "trip_count", "passengers", "revenue"
    )


def reload_metric_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how loading the resent months would change the three business metrics."""
    resent_df = read_trips(spark, data_dir, "trips_resent", RELOADED_PERIODS)
    return business.compare_restated_metrics(
        read_trips(spark, data_dir), resent_df, RELOADED_PERIODS
    )


def gold_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize dashboard measures with all subtotals so the dashboard never scans trips."""
    table = Table(Workspace(spark, data_dir).namespace, "gold_dashboard_cube")
    table.replace_all(business.build_dashboard_cube(read_trips(spark, data_dir)))
    return table.read()


def gold_trip_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a denormalized table with one row per trip for BI tools."""
    table = Workspace(spark, data_dir).table("gold_trip_mart")
    mart_df = build_trip_mart(read_trips(spark, data_dir), read_zones(spark, data_dir))
    table.replace_all(mart_df)
    return table.read().select(mart_df.columns)
