"""Streaming jobs that maintain tables from a stream of trips.

Trips arrive months late and some are dated years in the future, so no watermark is used: it
would drop valid rows. Aggregations keep state only where the calendar bounds its size. Jobs
that need the full trip history store it in a table partitioned by pickup month. Each
micro-batch reads only the affected days and shuffles only the stored rows it could match, and
executors hold no state between batches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, year

from tierwell.analytics.business import (
    aggregate_hourly_totals,
    compute_metrics_from_totals,
    aggregate_totals,
)
from tierwell.datasets.taxi import PICKUP, TRIP_KEY, TRIP_TYPES
from tierwell.functions.clock import hour_start
from tierwell.operators.changes import semi_join_by_hash
from tierwell.plans.merging import (
    DAY_COLUMN,
    append_unseen,
    append_sorted_by_day,
    read_matching_days,
    read_duplicate_candidates,
    upsert,
)
from tierwell.streaming.sinks import Writers
from tierwell.tables.scratch import scratch_folder, materialize
from tierwell.tables.table import PeriodTable, SectionedTable, cluster_by_period


def _with_period_columns(df: DataFrame, timestamp_col: str) -> DataFrame:
    return df.withColumns({"year": year(timestamp_col), "month": month(timestamp_col)})


def _with_pickup_date_columns(df: DataFrame) -> DataFrame:
    return _with_period_columns(
        df.withColumn(DAY_COLUMN, col(PICKUP).cast("date")), PICKUP
    )


def business_metrics(table: SectionedTable, trips: DataFrame) -> Writers:
    """Maintain the three business metrics in a table partitioned by ``metric``.

    State holds 24 hourly totals per period. Readers see the old values until new ones are written.
    """
    totals = aggregate_hourly_totals(trips)
    table.create(compute_metrics_from_totals(totals).schema)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        table.replace_sections(compute_metrics_from_totals(batch_df))

    return {
        "metrics": totals.writeStream.outputMode("complete").foreachBatch(write_batch)
    }


def zone_hourly_demand(table: PeriodTable, trips: DataFrame) -> Writers:
    """Maintain hourly totals per pickup zone, rewriting only the months that have updates."""
    trips_with_zone = trips.filter(col("pulocationid").isNotNull())
    totals = aggregate_totals(
        trips_with_zone, "pulocationid", hour_start(col(PICKUP)).alias("hour_start")
    )
    totals = _with_period_columns(
        totals.withColumn("revenue", F.round("revenue", 2)), "hour_start"
    )
    table.create(totals.schema)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # Materialize the batch once, since each action on it would recompute the aggregation.
        with scratch_folder(table.spark) as scratch_dir:
            batch_df.write.parquet(f"{scratch_dir}/changed")
            updates_df = table.spark.read.schema(batch_df.schema).parquet(
                f"{scratch_dir}/changed"
            )
            keys = ["pulocationid", "hour_start"]
            upsert(table, cluster_by_period(updates_df), keys, keys_repeat=False)

    return {
        "zone_hours": totals.writeStream.outputMode("update").foreachBatch(upsert_batch)
    }


def distinct_records(table: PeriodTable, trips: DataFrame) -> Writers:
    """Append deduplicated trip records. Duplicates share a pickup time, and thus a partition."""
    records = _with_pickup_date_columns(trips.select(*TRIP_TYPES))
    table.create(records.schema)
    writer = records.writeStream.foreachBatch(
        lambda batch_df, _: append_unseen(table, batch_df)
    )
    return {"records": writer}


def refund_matches(
    matches: PeriodTable, charges: PeriodTable, refunds: PeriodTable, trips: DataFrame
) -> Writers:
    """Append each trip and amount once both its charge and refund have arrived, in either order.

    The ``charges`` and ``refunds`` tables persist the entries seen so far.
    """
    amount = col("total_amount")
    entries = trips.filter(amount != 0).select(
        *TRIP_KEY,
        F.abs(amount).alias("refunded_amount"),
        (amount < 0).alias("is_refund"),
    )
    entries = _with_pickup_date_columns(entries)
    matches.create(entries.drop("is_refund").schema)
    match_batch = partial(match_refunds, matches, charges, refunds)
    return {"refunds": entries.writeStream.foreachBatch(match_batch)}


def match_refunds(
    matches: PeriodTable,
    charges: PeriodTable,
    refunds: PeriodTable,
    entries: DataFrame,
    _: int,
) -> None:
    """Match new charges to refunds with the same pickup date, and new refunds to stored charges.

    Refunds are rare, so few charges are shuffled. A replayed batch stores its entries twice,
    which does not affect the matches.
    """
    new_refunds = entries.filter("is_refund").drop("is_refund")
    new_charges = entries.filter("NOT is_refund").drop("is_refund")
    append_sorted_by_day(refunds, cluster_by_period(new_refunds))
    known_refunds = read_matching_days(refunds, entries.drop("is_refund"))
    candidates = semi_join_by_hash(new_charges, known_refunds, new_charges.columns)
    candidates = candidates.unionByName(read_duplicate_candidates(charges, new_refunds))
    with scratch_folder(matches.spark) as scratch_dir:
        append_unseen(
            matches,
            materialize(known_refunds.intersect(candidates), scratch_dir / "matched"),
        )
    append_sorted_by_day(charges, new_charges)
