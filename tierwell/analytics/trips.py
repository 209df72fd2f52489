"""Trip-level filters and derived columns, and the denormalized trip mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour, when

from tierwell.datasets.taxi import DROPOFF, PICKUP, SILVER_TYPES, TAXI
from tierwell.functions.casts import truncating_cast
from tierwell.functions.clock import (
    daypart,
    month_index,
    seconds_between,
    whole_seconds_between,
)
from tierwell.operators.conform import conform
from tierwell.operators.joins import can_broadcast, join_lookup
from tierwell.periods import PERIOD_COLUMNS, period_index


def filter_valid_trips(bronze: DataFrame) -> DataFrame:
    """Return bronze rows that pass silver validation, cast to silver types, keeping all columns."""
    return conform(TAXI.silver.valid(bronze), SILVER_TYPES, cast=truncating_cast)


def pickup_hour() -> Column:
    return hour(PICKUP).alias("num_horas")


def pickup_daypart() -> Column:
    return daypart(hour(PICKUP)).alias("des_periodo")


def month_offset() -> Column:
    """Return the number of calendar months from a trip's source file period to its pickup."""
    return month_index(col(PICKUP)) - period_index()


def filter_pickups_in_period(trips: DataFrame) -> DataFrame:
    """Keep trips picked up in their file's month, dropping late records and bad timestamps."""
    return trips.filter(month_offset() == 0)


def filter_known_routes(trips: DataFrame) -> DataFrame:
    """Keep trips with non-null pickup and drop-off zone IDs."""
    return trips.filter(
        col("pulocationid").isNotNull() & col("dolocationid").isNotNull()
    )


def timed_routes(trips: DataFrame) -> DataFrame:
    """Add integer ``duration_seconds`` and keep trips of at least one second with both zone IDs."""
    duration = whole_seconds_between(col(PICKUP), col(DROPOFF))
    return (
        filter_known_routes(trips)
        .withColumn("duration_seconds", duration)
        .filter("duration_seconds > 0")
    )


def with_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup and drop-off borough, zone name and service zone; null for unmatched zones."""
    zones = zones.select("location_id", "borough", "zone_name", "service_zone")
    use_broadcast = can_broadcast(zones)
    for prefix, join_key in (("pickup", "pulocationid"), ("dropoff", "dolocationid")):
        lookup = zones.toDF(
            join_key, f"{prefix}_borough", f"{prefix}_zone", f"{prefix}_service"
        )
        df = join_lookup(df, lookup, [join_key], "left", use_broadcast)
    return df


def build_trip_mart(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per trip, enriched with duration, speed, daypart and zone names."""
    duration = col("duration_seconds")
    with_duration = trips.withColumn(
        "duration_seconds", seconds_between(col(PICKUP), col(DROPOFF))
    )
    return with_zones(with_duration, zones).select(
        *PERIOD_COLUMNS,
        "vendorid",
        PICKUP,
        "passenger_count",
        "trip_distance",
        "total_amount",
        duration,
        when(duration > 0, col("trip_distance") * 3600 / duration).alias("speed_mph"),
        pickup_daypart(),
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
    )
