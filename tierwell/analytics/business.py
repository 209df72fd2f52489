"""The three business metrics, and the additive aggregates from which they can be derived.

Trips are assigned to their source file's month, not their pickup month, and combined across years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    desc,
    explode,
    format_string,
    grouping,
    lit,
    stack,
    when,
    zeroifnull,
)

from tierwell.analytics.trips import pickup_daypart, pickup_hour
from tierwell.functions.clock import am_pm, daypart
from tierwell.functions.money import sum_to_cent
from tierwell.periods import PERIOD_COLUMNS, Period, in_periods

MAY = 5


def mean_amount_by_month(trips: DataFrame) -> DataFrame:
    """Return the mean amount billed per trip for each calendar month."""
    trips_by_month = trips.groupBy(col("month").alias("des_mes"))
    return trips_by_month.agg(avg("total_amount").alias("val_media_total_mes")).orderBy(
        "des_mes"
    )


def mean_passengers_by_hour(trips: DataFrame, month: int = MAY) -> DataFrame:
    """Return the mean passengers per trip for each pickup hour in the given calendar month."""
    mean_column = "val_media_passageiros_hora"
    trips_by_hour = trips.filter(col("month") == month).groupBy(pickup_hour())
    return (
        trips_by_hour.agg(avg("passenger_count").alias(mean_column))
        .select(am_pm(col("num_horas")).alias("des_am_pm"), "num_horas", mean_column)
        .orderBy("num_horas")
    )


def demand_by_daypart(trips: DataFrame) -> DataFrame:
    """Return trip count and revenue per daypart, ordered by descending trip count."""
    return (
        trips.groupBy(pickup_daypart())
        .agg(
            count("*").alias("num_qtd_corridas"),
            F.sum("total_amount").alias("val_total_periodo"),
        )
        .orderBy(desc("num_qtd_corridas"), "des_periodo")
    )


def aggregate_totals(trips: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Aggregate ``trip_count``, ``passengers`` and ``revenue`` per key. Supports streaming input."""
    return trips.groupBy(*group_keys).agg(
        count("*").alias("trip_count"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("total_amount").alias("revenue"),
    )


def aggregate_hourly_totals(trips: DataFrame) -> DataFrame:
    """Aggregate by period and pickup hour, the coarsest grain that supports all three metrics."""
    return aggregate_totals(trips, *PERIOD_COLUMNS, pickup_hour())


def compute_metrics_from_totals(totals: DataFrame, *group_keys: str) -> DataFrame:
    """Compute all three metrics from hourly totals as ``metric, bucket, trip_count, metric_value``."""
    hour, month = col("num_horas"), col("month")
    may_hour = when(month == MAY, format_string("%02d", hour))
    metric_specs = (
        (
            lit("monthly_amount"),
            format_string("%02d", month),
            col("revenue"),
            lit(True),
        ),
        (lit("may_passengers"), may_hour, col("passengers").cast("double"), lit(True)),
        (lit("daypart_revenue"), daypart(hour), col("revenue"), lit(False)),
    )
    stacked = stack(
        lit(len(metric_specs)), *(expr for spec in metric_specs for expr in spec)
    )
    metric_value = F.sum("amount") / when(
        col("per_trip"), F.sum("trip_count")
    ).otherwise(1)
    return (
        totals.select(
            *group_keys,
            "trip_count",
            stacked.alias("metric", "bucket", "amount", "per_trip"),
        )
        .filter(col("bucket").isNotNull())
        .groupBy(*group_keys, "metric", "bucket", "per_trip")
        .agg(
            F.sum("trip_count").alias("trip_count"), metric_value.alias("metric_value")
        )
        .drop("per_trip")
    )


def compare_restated_metrics(
    current_trips: DataFrame, restated_trips: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Compare the metrics before and after replacing the given periods with restated trips.

    Each input is scanned once: totals for unchanged periods are reused for both versions.
    """
    is_restated = in_periods(periods)
    sides = when(is_restated, lit(["old"])).otherwise(lit(["old", "new"]))
    totals = (
        aggregate_hourly_totals(current_trips)
        .withColumn("side", explode(sides))
        .unionByName(
            aggregate_hourly_totals(restated_trips.filter(is_restated)).withColumn(
                "side", lit("new")
            )
        )
    )

    def get_side_value(side: str, column_name: str) -> Column:
        return F.max(when(col("side") == side, col(column_name)))

    return (
        compute_metrics_from_totals(totals, "side")
        .groupBy("metric", "bucket")
        .agg(
            zeroifnull(get_side_value("old", "trip_count")).alias("old_trips"),
            zeroifnull(get_side_value("new", "trip_count")).alias("new_trips"),
            get_side_value("old", "metric_value").alias("old_value"),
            get_side_value("new", "metric_value").alias("new_value"),
        )
    )


def build_dashboard_cube(trips: DataFrame) -> DataFrame:
    """Build a cube of measures over year, month, daypart and vendor.

    The cube expands each row sixteenfold, so trips are pre-aggregated to its finest grain.
    """
    dimensions = (*PERIOD_COLUMNS, "des_periodo", "vendorid")
    base_totals = aggregate_totals(trips, *PERIOD_COLUMNS, pickup_daypart(), "vendorid")
    grouped_by = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in dimensions)
    )
    measures = {
        "trip_count": F.sum("trip_count"),
        "revenue": sum_to_cent("revenue"),
        "mean_amount": sum_to_cent("revenue") / F.sum("trip_count"),
        "mean_passengers": F.sum("passengers") / F.sum("trip_count"),
    }
    return (
        base_totals.cube(*dimensions)
        .agg(
            grouped_by.alias("grouped_by"),
            *(measures[name].alias(name) for name in measures),
        )
        .select("grouped_by", *dimensions, *measures)
    )
