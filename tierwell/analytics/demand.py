"""Trip demand metrics by date and time of day."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    hour,
    least,
    lit,
    sequence,
    timestamp_add,
    when,
    zeroifnull,
)

from tierwell.analytics.business import aggregate_totals
from tierwell.analytics.trips import (
    filter_pickups_in_period,
    pickup_daypart,
    pickup_hour,
)
from tierwell.datasets.taxi import DROPOFF, PICKUP
from tierwell.functions.clock import am_pm, iso_weekday
from tierwell.operators.timeline import daily_peak_overlap
from tierwell.tables.scratch import materialize

_WEEK_LAGS = range(7)
_SAME_WEEKDAY_LAGS = (7, 14, 21, 28)


def label_pickup_times(df: DataFrame) -> DataFrame:
    """Return each pickup time with its hour, AM/PM label and daypart; null for a null pickup."""
    am_pm_label = am_pm(hour(PICKUP)).alias("des_am_pm")
    return df.select(PICKUP, pickup_hour(), am_pm_label, pickup_daypart())


def build_daily_series(
    trips: DataFrame, min_ratio: float = 0.5, max_ratio: float = 1.5
) -> DataFrame:
    """Build a gap-filled daily series of trips and revenue with a 7-day mean and an anomaly flag.

    A day is flagged as unusual if its trip count is below ``min_ratio`` or above ``max_ratio``
    times the mean for the same weekday over the previous four weeks. Only trips picked up in
    their source file's month are included.
    """
    daily = materialize(
        aggregate_totals(
            filter_pickups_in_period(trips), col(PICKUP).cast("date").alias("day")
        )
    )
    date_range = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = date_range.select(
        "first", explode(sequence(lit(0), datediff("last", "first"))).alias("age")
    ).select(date_add("first", "age").alias("pickup_date"), "age")

    def sum_over_lags(col_name: str, lags: Iterable[int]) -> Column:
        return F.sum(when(col("lag").isin(*lags), col(col_name)))

    lagged_totals = (
        daily.withColumn("lag", explode(lit([*_WEEK_LAGS, *_SAME_WEEKDAY_LAGS])))
        .groupBy(date_add("day", "lag").alias("pickup_date"))
        .agg(
            sum_over_lags("trip_count", [0]).alias("trip_count"),
            sum_over_lags("revenue", [0]).alias("revenue"),
            sum_over_lags("trip_count", _WEEK_LAGS).alias("in_week"),
            sum_over_lags("trip_count", _SAME_WEEKDAY_LAGS).alias("on_weekday"),
        )
    )
    day_index = col("age")
    count = zeroifnull("trip_count")
    baseline = when(
        day_index >= max(_SAME_WEEKDAY_LAGS),
        zeroifnull("on_weekday") / len(_SAME_WEEKDAY_LAGS),
    )
    return calendar.join(lagged_totals, "pickup_date", "left").select(
        "pickup_date",
        count.alias("trip_count"),
        F.round(zeroifnull("revenue"), 2).alias("revenue"),
        (zeroifnull("in_week") / least(day_index + 1, lit(len(_WEEK_LAGS)))).alias(
            "mean_trips_7d"
        ),
        baseline.alias("usual_trips"),
        ((count < min_ratio * baseline) | (count > max_ratio * baseline))
        .eqNullSafe(True)
        .alias("unusual"),
    )


def demand_by_weekday_and_hour(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts, party sizes and mean amount for each of the 168 hours of the week."""
    hourly_stats = trips.groupBy(
        iso_weekday(col(PICKUP)).alias("weekday"), pickup_hour()
    ).agg(
        F.count("*").alias("trip_count"),
        count_if(col("passenger_count") == 1).alias("solo_trips"),
        count_if(col("passenger_count") > 1).alias("group_trips"),
        avg("passenger_count").alias("mean_passengers"),
        avg("total_amount").alias("mean_amount"),
    )
    week_hours = trips.sparkSession.range(0, 7 * 24, numPartitions=1).select(
        (col("id") / 24 + 1).cast("int").alias("weekday"),
        (col("id") % 24).cast("int").alias("num_horas"),
    )
    grid = week_hours.join(hourly_stats, ["weekday", "num_horas"], "left")
    return grid.fillna(0, ["trip_count", "solo_trips", "group_trips"])


def peak_concurrency_by_day(trips: DataFrame, max_trip_hours: int = 24) -> DataFrame:
    """Return the peak number of concurrent trips per day.

    Trips longer than ``max_trip_hours`` are excluded because the meter was likely left running.
    """
    plausible_trips = trips.filter(
        col(DROPOFF) <= timestamp_add("HOUR", lit(max_trip_hours), PICKUP)
    )
    peaks = daily_peak_overlap(plausible_trips, PICKUP, DROPOFF)
    return peaks.toDF("service_date", "peak_trips", "peak_at")
