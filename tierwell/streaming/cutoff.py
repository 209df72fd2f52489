"""Daily totals that are finalized after a grace period, with late trips stored separately.

The cutoff advances with the file's period rather than event time, so a meter with a wrong date
cannot close days early, as it would with a watermark. A monthly file may still add to the last
``grace_days + 1`` days of the previous month; all earlier days are closed to that file and to every
later one. Whether a trip is late therefore depends only on its own row, regardless of how the files
are split into parts or batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    format_string,
    lit,
    make_date,
    sort_array,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from tierwell.datasets.taxi import PICKUP
from tierwell.periods import (
    PERIOD_COLUMNS,
    Period,
    Periods,
    in_periods,
    parse_periods,
    collect_periods,
)
from tierwell.plans.merging import append_batch, with_batch_id
from tierwell.streaming.sinks import Writers
from tierwell.tables.namespace import Namespace
from tierwell.tables.table import PeriodTable, cluster_by_period

_TOTALS_SCHEMA = (
    "pickup_date date, is_late boolean, trips bigint, amount double, batch_id bigint,"
    " year int, month int"
)
_NO_BATCH = -1


class DailyCutoff:
    """Writes daily subtotals per file and batch to ``totals``, and late rows to ``late_trips``."""

    def __init__(self, namespace: Namespace, grace_days: int = 3) -> None:
        self.grace_days = grace_days
        self.totals = PeriodTable(namespace, "gold_daily_totals")
        self.late_trips = PeriodTable(namespace, "late_trips")
        self.totals.create(StructType.fromDDL(_TOTALS_SCHEMA))

    def writers(self, trips_df: DataFrame) -> Writers:
        return {"daily_cutoff": trips_df.writeStream.foreachBatch(self.apply)}

    def apply(self, trips_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to the totals and route trips for closed days to ``late_trips``."""
        is_late = self._is_closed(col(PICKUP).cast("date"), col("year"), col("month"))
        periods = collect_periods(trips_df)
        totals_df = _daily_totals(trips_df, is_late)
        for table, df in (
            (self.late_trips, trips_df.filter(is_late)),
            (self.totals, totals_df),
        ):
            append_batch(table, cluster_by_period(df), batch_id, periods)

    def report(self) -> DataFrame:
        """Return each day's closed flag, on-time and late totals, and periods with late trips."""
        pickup_date = col("pickup_date")
        is_late = col("is_late")
        latest_period = max(self.totals.periods(), default=Period(1, 1))
        is_closed = self._is_closed(
            pickup_date, lit(latest_period.year), lit(latest_period.month)
        )
        late_periods = collect_set(
            when(is_late, format_string("%04d-%02d", *PERIOD_COLUMNS))
        )

        def sum_if(column_name: str, condition: Column) -> Column:
            return F.sum(when(condition, col(column_name)).otherwise(0))

        return (
            self.totals.read()
            .groupBy(pickup_date, is_closed.alias("closed"))
            .agg(
                sum_if("trips", ~is_late).alias("trip_count"),
                F.round(sum_if("amount", ~is_late), 2).alias("revenue"),
                sum_if("trips", is_late).alias("late_trips"),
                F.round(sum_if("amount", is_late), 2).alias("late_revenue"),
                when(F.max(is_late), array_join(sort_array(late_periods), ",")).alias(
                    "reload_periods"
                ),
            )
        )

    def periods_to_reload(self) -> list[Period]:
        """Return the periods whose files contain late trips."""
        return collect_periods(self.totals.read().filter("is_late"))

    def reload(self, trips_df: DataFrame, periods: Periods) -> None:
        """Recompute the given periods' totals, backfilling their late trips into closed days.

        ``trips_df`` must contain all rows of these periods, as silver does. Call this between runs
        of the stream, after it has committed its last batch.
        """
        periods = parse_periods(periods)
        totals_df = _daily_totals(trips_df.filter(in_periods(periods)), lit(False))
        self.late_trips.drop_periods(periods)
        self.totals.replace_periods(
            cluster_by_period(with_batch_id(totals_df, _NO_BATCH)), periods
        )

    def _is_closed(self, pickup_date: Column, year: Column, month: Column) -> Column:
        """Check whether the date falls before the cutoff for the given month's file."""
        previous_month_end = unix_date(make_date(year, month, lit(1))) - 1
        return unix_date(pickup_date) + self.grace_days < previous_month_end


def _daily_totals(trips_df: DataFrame, is_late: Column) -> DataFrame:
    pickup_date = col(PICKUP).cast("date").alias("pickup_date")
    return trips_df.groupBy(*PERIOD_COLUMNS, pickup_date, is_late.alias("is_late")).agg(
        count("*").alias("trips"), F.sum("total_amount").alias("amount")
    )
