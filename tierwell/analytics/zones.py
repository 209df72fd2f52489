"""Trip metrics by zone, borough and route."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    row_number,
    stack,
    when,
)

from tierwell.analytics.business import aggregate_totals
from tierwell.analytics.trips import (
    pickup_daypart,
    pickup_hour,
    timed_routes,
    filter_known_routes,
    with_zones,
)
from tierwell.datasets.taxi import DROPOFF, PICKUP, ROUTE
from tierwell.functions.money import sum_to_cent
from tierwell.operators.clustering import k_means
from tierwell.operators.distributions import exact_percentiles
from tierwell.operators.graph import page_rank, shortest_paths
from tierwell.periods import PERIOD_COLUMNS


def rank_pickup_zones(trips: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top zones by pickups per period and daypart, breaking ties by lowest zone ID."""
    group_cols = (*PERIOD_COLUMNS, "des_periodo")
    trips_with_zone = trips.filter(col("pulocationid").isNotNull())
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("trip_count"), "pulocationid"
    )
    zone_names = zones.select(col("location_id").alias("pulocationid"), "zone_name")
    return (
        aggregate_totals(
            trips_with_zone, *PERIOD_COLUMNS, pickup_daypart(), "pulocationid"
        )
        .withColumns(
            {
                "zone_rank": row_number().over(rank_window),
                "revenue": F.round("revenue", 2),
            }
        )
        .filter(col("zone_rank") <= top_n)
        .join(zone_names, "pulocationid", "left")
        .select(
            *group_cols,
            "zone_rank",
            "pulocationid",
            "zone_name",
            "trip_count",
            "revenue",
        )
    )


def aggregate_borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate traffic by borough pair. Zones are joined per route rather than per trip."""
    borough_cols = ("pickup_borough", "dropoff_borough")
    boroughs = (coalesce(name, lit("Unknown")).alias(name) for name in borough_cols)
    is_airport = (col("pickup_service") == "airport") | (
        col("dropoff_service") == "airport"
    )
    origin_total = F.sum("trip_count").over(Window.partitionBy("pickup_borough"))
    return (
        with_zones(aggregate_totals(trips, *ROUTE), zones)
        .groupBy(*boroughs)
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.sum("passengers").alias("passengers"),
            sum_to_cent("revenue").alias("revenue"),
            F.sum(when(is_airport, col("trip_count")).otherwise(0)).alias(
                "airport_trips"
            ),
        )
        .withColumn("origin_share", col("trip_count") / origin_total)
    )


def compute_hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Compute pickups, drop-offs and net inflow per zone and hour of day in a single scan."""
    events = stack(
        lit(2),
        *(col("pulocationid"), F.hour(PICKUP), lit(False)),
        *(col("dolocationid"), F.hour(DROPOFF), lit(True)),
    )
    is_dropoff = col("arrives")
    return (
        trips.select(events.alias("location_id", "num_horas", "arrives"))
        .filter(col("location_id").isNotNull())
        .groupBy("location_id", "num_horas")
        .agg(
            count_if(~is_dropoff).alias("pickups"),
            count_if(is_dropoff).alias("dropoffs"),
        )
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
    )


def compute_route_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of trip duration per route and daypart."""
    durations = timed_routes(trips).select(*ROUTE, pickup_daypart(), "duration_seconds")
    levels = {"median_seconds": 50, "p90_seconds": 90}
    percentiles = exact_percentiles(
        durations, [*ROUTE, "des_periodo"], "duration_seconds", levels
    )
    return percentiles.withColumnRenamed("value_count", "trip_count")


def compute_zone_pagerank(trips: DataFrame) -> DataFrame:
    """Score zones by PageRank on the route graph, with edges weighted by trip count."""
    edges = (
        filter_known_routes(trips)
        .groupBy(*ROUTE)
        .count()
        .toDF("source", "target", "weight")
    )
    return page_rank(edges).toDF("location_id", "score")


def compute_shortest_travel_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute shortest-path travel times between zones.

    Edges are routes with at least ``min_trips`` trips, weighted by median duration.
    """
    durations = timed_routes(trips)
    medians = exact_percentiles(
        durations, ROUTE, "duration_seconds", {"cost": 50}, min_trips
    )
    edges = medians.select(*ROUTE, "cost").toDF("source", "target", "cost")
    return shortest_paths(edges).toDF("from_zone", "to_zone", "seconds", "links")


def cluster_zones_by_hourly_demand(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 50
) -> DataFrame:
    """Cluster pickup zones with k-means on their share of trips in each hour of the day."""
    trips_with_zone = trips.filter(col("pulocationid").isNotNull())
    hourly_counts = trips_with_zone.groupBy("pulocationid", pickup_hour()).count()
    hourly_shares = (
        F.sum(when(col("num_horas") == hour, col("count")).otherwise(0))
        / F.sum("count")
        for hour in range(24)
    )
    profiles = (
        hourly_counts.groupBy("pulocationid")
        .agg(F.sum("count").alias("trip_count"), array(*hourly_shares).alias("profile"))
        .filter(col("trip_count") >= min_trips)
    )
    return k_means(profiles, "pulocationid", "profile", num_clusters).drop("profile")
