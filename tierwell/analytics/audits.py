"""Data quality audits for incorrect or incomplete trip data, beyond the silver validation rules."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_add,
    when,
    zeroifnull,
)

from tierwell.analytics.trips import (
    month_offset,
    filter_pickups_in_period,
    filter_known_routes,
    with_zones,
)
from tierwell.datasets.taxi import DROPOFF, PICKUP, ROUTE
from tierwell.functions.money import to_cents, is_finite, sum_to_cent
from tierwell.operators.distributions import exact_percentiles
from tierwell.operators.joins import join_computed
from tierwell.operators.timeline import find_time_gaps
from tierwell.periods import PERIOD_COLUMNS, period_columns, period_index

# Charges that make up a trip's total. cbd_congestion_fee only appears in files from 2025 onward.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)


def pickups_by_month_offset(trips: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by period and the pickup's month offset from that period."""
    period_trip_count = F.sum("trip_count").over(Window.partitionBy(*PERIOD_COLUMNS))
    return (
        trips.groupBy(*PERIOD_COLUMNS, month_offset().alias("month_offset"))
        .agg(
            count("*").alias("trip_count"), sum_to_cent("total_amount").alias("revenue")
        )
        .withColumn("share", col("trip_count") / period_trip_count)
    )


def audit_plausibility_rules(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the flagged trip count and mean unflagged amount per period and optional rule."""
    pickup = col(PICKUP)
    dropoff = col(DROPOFF)
    distance = col("trip_distance")
    flag_conditions = {
        "non_positive_amount": col("total_amount") <= 0,
        "not_after_pickup": dropoff <= pickup,
        "over_12_hours": dropoff > timestamp_add("HOUR", lit(12), pickup),
        "bad_distance": distance.isNull() | (distance <= 0) | (distance > 500),
        "unknown_zone": col("pickup_borough").isNull()
        | col("dropoff_borough").isNull(),
    }
    totals_by_flags = (
        with_zones(trips, zones)
        .groupBy(
            *PERIOD_COLUMNS,
            *(condition.alias(name) for name, condition in flag_conditions.items()),
        )
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("amount"))
    )
    is_flagged = col("is_flagged")
    unflagged_amount, unflagged_trips = (
        F.sum(when(~is_flagged, col(name))) for name in ("amount", "trips")
    )
    id_columns = [*PERIOD_COLUMNS, "trips", "amount"]
    return (
        totals_by_flags.unpivot(
            id_columns, list(flag_conditions), "rule_name", "is_flagged"
        )
        .groupBy(*PERIOD_COLUMNS, "rule_name")
        .agg(
            F.sum(when(is_flagged, col("trips")).otherwise(0)).alias("flagged"),
            (unflagged_amount / unflagged_trips).alias("mean_amount_without"),
        )
    )


def _sum_charges_in_cents(bronze: DataFrame) -> Column:
    """Sum each row's charges in cents, treating null, missing or non-finite charges as zero."""
    return sum(
        zeroifnull(to_cents(col(name)))
        for name in CHARGE_COLUMNS
        if name in bronze.columns
    )


def reconcile_fare_totals(bronze: DataFrame) -> DataFrame:
    """Reconcile bronze totals against the sum of their charges, in cents, per period and vendor."""
    total = col("total_amount")
    difference = col("gap")
    differences = bronze.filter(is_finite(total)).withColumn(
        "gap", to_cents(total) - _sum_charges_in_cents(bronze)
    )
    measures = {
        "checked_rows": count("*"),
        "under_rows": count_if(difference < 0),
        "over_rows": count_if(difference > 0),
        "gap_cents": F.sum(difference),
    }
    return (
        differences.groupBy(period_index().alias("period"), "vendorid")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select(*period_columns(col("period")), "vendorid", *measures)
    )


def summarize_rejected_revenue(rejected: DataFrame) -> DataFrame:
    """Summarize rows and revenue excluded from the metrics, per period and set of failed rules.

    ``billed_cents`` sums the totals. For rows without a usable total, ``rebuilt_cents`` sums
    their individual charges instead.
    """
    billed_cents = to_cents(col("total_amount"))
    rebuilt_cents = when(
        billed_cents.isNull(), _sum_charges_in_cents(rejected)
    ).otherwise(0)
    return rejected.groupBy(*period_columns(period_index()), "reasons").agg(
        count("*").alias("rejected_rows"),
        F.sum(zeroifnull(billed_cents)).alias("billed_cents"),
        F.sum(rebuilt_cents).alias("rebuilt_cents"),
    )


def find_vendor_activity_gaps(
    bronze: DataFrame, gap_threshold: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Find long gaps between each vendor's pickups, ignoring pickups outside their file's period."""
    vendor_trips = filter_pickups_in_period(bronze).filter(col("vendorid").isNotNull())
    return find_time_gaps(vendor_trips, ["vendorid"], PICKUP, gap_threshold)


def find_amount_outliers(
    trips: DataFrame, iqr_multiplier: int = 3, min_trips: int = 5
) -> DataFrame:
    """Find positive amounts more than ``iqr_multiplier`` IQRs outside their route's quartiles."""
    total = col("total_amount")
    amount = col("amount_cents")
    charges = (
        filter_known_routes(trips)
        .filter((total > 0) & is_finite(total))
        .select(*ROUTE, PICKUP, to_cents(total).alias("amount_cents"))
    )
    percentiles = {"q1_cents": 25, "q3_cents": 75}
    quartiles = exact_percentiles(
        charges, ROUTE, "amount_cents", percentiles, min_trips
    )
    charges_with_quartiles = join_computed(
        charges, quartiles.drop("value_count"), ROUTE
    )
    q1, q3 = col("q1_cents"), col("q3_cents")
    margin = iqr_multiplier * (q3 - q1)
    return charges_with_quartiles.filter(~amount.between(q1 - margin, q3 + margin))
