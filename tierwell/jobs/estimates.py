"""Approximate metrics computed from stored monthly sketches and a sample of trips."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, concat_ws, count, split

from tierwell.analytics.trips import filter_known_routes
from tierwell.datasets.taxi import ROUTE, SILVER_TYPES
from tierwell.jobs.inputs import Workspace, read_trips
from tierwell.operators import sketches
from tierwell.operators.sampling import sample_rows
from tierwell.periods import PERIOD_COLUMNS
from tierwell.plans.derived import DerivedTable

# Routes with 0.2% of a year's trips must be reported and those below 0.1% must not. The threshold
# is the midpoint, so the margin on either side exceeds the sketch's error bound.
FREQUENT_ROUTE_MIN_SHARE = 0.0015

SAMPLE_FRACTION = 0.1


def _build_derived_table(
    workspace: Workspace,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    trips: DataFrame,
) -> DataFrame:
    """Build a table that ``DerivedTable.refresh`` can update month by month after a reload."""
    return DerivedTable(workspace.table(name), transform, shrinks=True).rebuild(trips)


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 amounts per month, per year and overall from monthly sketches."""
    sketches_df = _build_derived_table(
        Workspace(spark, data_dir),
        "gold_amount_sketches",
        lambda trips: sketches.build_quantile_sketches(trips, "total_amount"),
        read_trips(spark, data_dir),
    )
    estimates_df = sketches.estimate_quantiles(
        sketches_df, {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
    return estimates_df.withColumnRenamed("row_count", "trip_count")


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route counts per month, per year and overall from monthly sketches."""
    sketches_df = _build_derived_table(
        Workspace(spark, data_dir),
        "gold_route_sketches",
        lambda trips: sketches.build_distinct_sketches(
            filter_known_routes(trips), *ROUTE
        ),
        read_trips(spark, data_dir),
    )
    estimates_df = sketches.estimate_distinct(sketches_df)
    return estimates_df.withColumnsRenamed(
        {"row_count": "trip_count", "distinct_count": "routes"}
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's most frequent routes from monthly sketches."""
    sketches_df = _build_derived_table(
        Workspace(spark, data_dir),
        "gold_frequent_route_sketches",
        lambda trips: sketches.build_frequent_item_sketches(
            filter_known_routes(trips), concat_ws(">", *ROUTE)
        ),
        read_trips(spark, data_dir),
    )
    zone_ids = split("item", ">").cast("array<bigint>")
    return sketches.estimate_frequent_items(
        sketches_df, FREQUENT_ROUTE_MIN_SHARE
    ).select(
        "year",
        *(zone_ids[index].alias(name) for index, name in enumerate(ROUTE)),
        col("estimate").alias("estimated_trips"),
        col("row_count").alias("year_trips"),
    )


def sampled_monthly_mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% sample of silver and use it to estimate monthly mean amounts."""
    silver_df = read_trips(spark, data_dir).select(*SILVER_TYPES)
    sample_df = _build_derived_table(
        Workspace(spark, data_dir),
        "silver_taxi_sample",
        lambda trips: sample_rows(trips, SAMPLE_FRACTION),
        silver_df,
    )
    estimates_df = sample_df.groupBy(*PERIOD_COLUMNS).agg(
        count("*").alias("sample_rows"), avg("total_amount").alias("estimated_mean")
    )
    counts_df = silver_df.groupBy(*PERIOD_COLUMNS).agg(count("*").alias("trip_count"))
    return counts_df.join(estimates_df, list(PERIOD_COLUMNS), "left").fillna(
        0, "sample_rows"
    )
