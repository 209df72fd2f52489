"""Revenue breakdowns and monthly trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tierwell.analytics.business import aggregate_totals
from tierwell.datasets.taxi import PICKUP, TRIP_KEY
from tierwell.functions.clock import month_index
from tierwell.functions.money import sum_to_cent
from tierwell.operators.changes import row_hash
from tierwell.operators.joins import join_computed
from tierwell.periods import PERIOD_COLUMNS, period_columns, period_index

# Treat sums within this tolerance as zero: offsetting amounts can leave floating-point error.
_REVENUE_EPSILON = 1e-9


def trend_by_period(trips: DataFrame) -> DataFrame:
    """Return trips and revenue per period with month-over-month and year-over-year ratios."""
    lag = col("lag")

    def lagged(col_name: str, months: int) -> Column:
        return F.max(when(lag == months, col(col_name)))

    def revenue_ratio(months: int) -> Column:
        baseline = lagged("revenue", months)
        return when(F.abs(baseline) > _REVENUE_EPSILON, lagged("revenue", 0) / baseline)

    period_totals = (
        aggregate_totals(trips, period_index().alias("period"))
        .withColumn("lag", explode(lit([0, 1, 12])))
        .groupBy(*period_columns(col("period") + lag))
        .agg(
            lagged("trip_count", 0).alias("trip_count"),
            lagged("revenue", 0).alias("revenue"),
            revenue_ratio(1).alias("previous_month_ratio"),
            revenue_ratio(12).alias("previous_year_ratio"),
        )
    )
    ytd_window = Window.partitionBy("year").orderBy("month")
    return period_totals.filter(col("trip_count").isNotNull()).select(
        *PERIOD_COLUMNS,
        "trip_count",
        "revenue",
        (col("revenue") / col("trip_count")).alias("mean_amount"),
        F.sum("revenue").over(ytd_window).alias("year_to_date_revenue"),
        "previous_month_ratio",
        "previous_year_ratio",
    )


def compare_file_and_pickup_months(trips: DataFrame) -> DataFrame:
    """Compare trip count and mean amount by source file month and by pickup month."""
    file_month = period_index().alias("filed")
    pickup_month = month_index(col(PICKUP)).alias("picked_up")
    unpivoted = aggregate_totals(trips, file_month, pickup_month).unpivot(
        ["trip_count", "revenue"], ["filed", "picked_up"], "basis", "period"
    )
    agg_exprs = []
    for basis in ("filed", "picked_up"):
        matches_basis = col("basis") == basis
        count = F.sum(when(matches_basis, col("trip_count")))
        revenue = F.sum(when(matches_basis, col("revenue")))
        agg_exprs.append(zeroifnull(count).alias(f"{basis}_trips"))
        agg_exprs.append((revenue / count).alias(f"{basis}_mean_amount"))
    return unpivoted.groupBy(*period_columns(col("period"))).agg(*agg_exprs)


def tips_by_payment_type(trips: DataFrame) -> DataFrame:
    """Return trip count, trip share, revenue and tip-to-fare ratio per period and payment type."""
    has_tip_rate = (col("fare_amount") > 0) & col("tip_amount").isNotNull()
    tips, fares = (
        F.sum(when(has_tip_rate, col(name))) for name in ("tip_amount", "fare_amount")
    )
    share = col("trip_count") / F.sum("trip_count").over(
        Window.partitionBy(*PERIOD_COLUMNS)
    )
    return (
        trips.groupBy(*PERIOD_COLUMNS, "payment_type")
        .agg(
            F.count("*").alias("trip_count"),
            sum_to_cent("total_amount").alias("revenue"),
            (tips / fares).alias("tip_rate"),
        )
        .withColumn("trip_share", share)
        .select(
            *PERIOD_COLUMNS,
            "payment_type",
            "trip_count",
            "trip_share",
            "revenue",
            "tip_rate",
        )
    )


def summarize_net_of_refunds(trips: DataFrame) -> DataFrame:
    """Return trip count and mean amount per period after netting refunds against charges.

    Each refund cancels at most one charge. Both are counted by trip key and absolute amount
    rather than joined pairwise, so duplicates aggregate to a single row. Trips with no matching
    refund are aggregated by period only.
    """
    amount = col("total_amount")
    trips = trips.withColumn("amount", F.abs(amount))
    trips = trips.withColumn("hash", row_hash([*TRIP_KEY, "amount"]))
    refund_hashes = (
        trips.filter(amount < 0).select("hash", lit(True).alias("named")).distinct()
    )
    match_key = when(col("named"), struct(*TRIP_KEY, "amount"))
    match_counts = (
        join_computed(trips, refund_hashes, ["hash"], "left")
        .groupBy(*PERIOD_COLUMNS, match_key)
        .agg(
            F.count("*").alias("records"),
            count_if(amount < 0).alias("refunds"),
            avg("amount").alias("amount"),
        )
    )
    charge_count = col("records") - col("refunds")
    cancelled_pairs = least(charge_count, col("refunds"))
    net_trips = charge_count - cancelled_pairs
    net_amount = F.sum(when(net_trips > 0, net_trips * col("amount")))
    return match_counts.groupBy(*PERIOD_COLUMNS).agg(
        F.sum("records").alias("trip_count"),
        F.sum(cancelled_pairs).alias("cancelled_pairs"),
        F.sum(col("refunds") - cancelled_pairs).alias("unmatched_refunds"),
        F.sum(net_trips).alias("net_trips"),
        try_divide(net_amount, F.sum(net_trips)).alias("net_mean_amount"),
    )
