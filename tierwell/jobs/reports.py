"""Reports on demand, revenue and the zone network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwell.analytics import demand, revenue, zones
from tierwell.datasets.taxi import PICKUP, TAXI
from tierwell.jobs.inputs import read_table, read_trips, read_zones
from tierwell.operators.conform import conform


def trip_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every raw record, valid or not, with its pickup hour, AM/PM and daypart."""
    pickups_df = conform(
        read_table(spark, data_dir, "trips"), {PICKUP: TAXI.types[PICKUP]}
    )
    return demand.label_pickup_times(pickups_df)


def daily_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts and revenue, with a weekly mean and an anomaly flag."""
    return demand.build_daily_series(read_trips(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts, party sizes and mean amount by weekday and hour."""
    return demand.demand_by_weekday_and_hour(read_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips for each day."""
    return demand.peak_concurrency_by_day(read_trips(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trips and revenue with month-over-month and year-over-year comparisons."""
    return revenue.trend_by_period(read_trips(spark, data_dir))


def monthly_mean_by_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean amounts grouped by source file month and by pickup month."""
    return revenue.compare_file_and_pickup_months(read_trips(spark, data_dir))


def payment_tip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips, revenue and tips by month and payment type."""
    return revenue.tips_by_payment_type(read_trips(spark, data_dir))


def refund_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trip counts and mean amounts after netting refunds against their charges."""
    return revenue.summarize_net_of_refunds(read_trips(spark, data_dir))


def top_zones_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest pickup zones for each month and daypart."""
    return zones.rank_pickup_zones(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, passengers, revenue and airport traffic between each pair of boroughs."""
    return zones.aggregate_borough_flows(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net flow of cabs per zone and hour to identify surpluses and shortages."""
    return zones.compute_hourly_net_flow(read_trips(spark, data_dir))


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median and tail trip durations for each route and daypart."""
    return zones.compute_route_duration_percentiles(read_trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank in the pickup-to-dropoff graph."""
    return zones.compute_zone_pagerank(read_trips(spark, data_dir))


def zone_fastest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest travel times between zones, including multi-hop paths."""
    return zones.compute_shortest_travel_times(read_trips(spark, data_dir))


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    return zones.cluster_zones_by_hourly_demand(read_trips(spark, data_dir))
