"""Forecast a month of hourly demand from the weekly seasonality of earlier months."""

from __future__ import annotations

import calendar
import statistics
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    hour,
    lit,
    sequence,
    size,
    sort_array,
    timestamp_add,
)

from tierwell.analytics.trips import filter_pickups_in_period
from tierwell.datasets.taxi import PICKUP
from tierwell.functions.clock import hour_start
from tierwell.operators.joins import join_lookup
from tierwell.periods import Period, period_index
from tierwell.tables.scratch import materialize

RECENT_MONTHS = 3

# Fraction of weekly counts trimmed from each tail when averaging an hour of the week.
TRIM_FRACTION = 1 / 8


def _weekdays(period: Period) -> list[int]:
    """Return the weekday of each day in the period (Monday is 0)."""
    first_weekday, num_days = calendar.monthrange(period.year, period.month)
    return [(first_weekday + day) % 7 for day in range(num_days)]


def expected_level(daily_trips: Mapping[Period, float], target: Period) -> float:
    """Estimate daily trips in the target month, relative to the mean of all earlier months.

    The trend is the median of the recent months. If those months and the target month all have
    prior-year data, the prior-year ratio of target to recent months is the seasonal factor.
    """
    if not daily_trips:
        return 0.0

    def median_trips(periods: Sequence[Period]) -> float:
        return statistics.median(daily_trips[period] for period in periods)

    recent = sorted(daily_trips)[-RECENT_MONTHS:]
    prior_year = [Period(period.year - 1, period.month) for period in (*recent, target)]
    seasonal_factor = 1.0
    if daily_trips.keys() >= set(prior_year):
        seasonal_factor = median_trips(prior_year[-1:]) / median_trips(prior_year[:-1])
    return (
        median_trips(recent) * seasonal_factor / statistics.mean(daily_trips.values())
    )


def _median_daily_trips(hourly_df: DataFrame) -> dict[Period, float]:
    """Return each month's median daily trip count, excluding days without trips.

    The median is robust to demand spikes and truncated source files.
    """
    day = col("hour_start").cast("date")
    daily_df = hourly_df.groupBy("period", day).agg(
        F.sum("actual_trips").alias("trips")
    )
    medians = daily_df.groupBy("period").agg(F.median("trips")).collect()
    return {Period.from_index(index): median for index, median in medians}


def _trimmed_mean(counts: Column, num_weeks: Column) -> Column:
    """Compute the trimmed mean of one hour-of-week's counts, zero-padded to ``num_weeks``."""
    padded = concat(array_repeat(lit(0), num_weeks - size(counts)), sort_array(counts))
    trim_count = floor(num_weeks * TRIM_FRACTION).cast("int")
    trimmed = F.slice(padded, trim_count + 1, num_weeks - 2 * trim_count)
    return aggregate(trimmed, lit(0.0), lambda total, count: total + count) / size(
        trimmed
    )


def forecast_borough_hours(
    trips: DataFrame, zones: DataFrame, target: Period
) -> DataFrame:
    """Return ``forecast_trips`` and ``actual_trips`` per borough and hour of the target month.

    The forecast is the borough's trimmed mean for that hour of the week over all earlier periods,
    including hours with no trips, scaled to the expected citywide demand level.
    """
    period = col("period")
    trips = filter_pickups_in_period(trips.filter(period_index() <= target.index))
    boroughs = zones.select(
        col("location_id").alias("pulocationid"), "borough"
    ).dropna()
    hourly_df = materialize(
        join_lookup(trips, boroughs, ["pulocationid"])
        .withColumns({"period": period_index(), "hour_start": hour_start(col(PICKUP))})
        .groupBy("borough", "period", "hour_start")
        .agg(F.count("*").alias("actual_trips"))
    )
    history_df = hourly_df.filter(period < target.index)
    daily_trips = _median_daily_trips(history_df)
    weekday_counts = Counter(
        weekday for month in daily_trips for weekday in _weekdays(month)
    )
    num_weeks = get(lit([weekday_counts[weekday] for weekday in range(7)]), "weekday")
    forecast = _trimmed_mean(col("counts"), num_weeks) * expected_level(
        daily_trips, target
    )

    hour_of_week = {"weekday": F.weekday("hour_start"), "hour": hour("hour_start")}
    weekly_profile = (
        history_df.withColumns(hour_of_week)
        .groupBy("borough", *hour_of_week)
        .agg(collect_list("actual_trips").alias("counts"))
        .withColumn("forecast_trips", forecast)
    )
    first_hour = lit(f"{target}-01").cast("timestamp_ntz")
    offsets = sequence(lit(0), lit(24 * len(_weekdays(target)) - 1))
    return (
        history_df.select("borough")
        .distinct()
        .withColumn("offset", explode(offsets))
        .withColumn("hour_start", timestamp_add("HOUR", "offset", first_hour))
        .withColumns(hour_of_week)
        .join(weekly_profile, ["borough", *hour_of_week], "left")
        .join(
            hourly_df.filter(period == target.index), ["borough", "hour_start"], "left"
        )
        .select("borough", "hour_start", "actual_trips", "forecast_trips")
        .fillna(0)
    )
