"""Time series operators that avoid sorting an entire series in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    lit,
    sequence,
    stack,
    struct,
    timestamp_add,
    when,
)

from tierwell.functions.clock import day_start, epoch_seconds, whole_seconds_between


def find_time_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, threshold: timedelta
) -> DataFrame:
    """Find gaps longer than ``threshold`` between consecutive timestamps of each key.

    Returns the keys with ``gap_start``, ``gap_end`` and ``gap_seconds``. Timestamps are grouped
    into buckets shorter than the threshold. No gap fits inside a bucket, so only its min and max
    matter, and each window partition has one row per bucket even for hot keys.
    """
    bucket = floor(
        epoch_seconds(col(time_col)) / max(threshold.total_seconds() // 2, 1)
    )
    buckets_df = (
        df.filter(col(time_col).isNotNull())
        .groupBy(*keys, bucket.alias("_slot"))
        .agg(F.min(time_col).alias("gap_end"), F.max(time_col).alias("_last"))
    )
    start, end = col("gap_start"), col("gap_end")
    key_window = Window.partitionBy(*keys).orderBy("_slot")
    return (
        buckets_df.withColumn("gap_start", lag("_last").over(key_window))
        .filter(end - start > lit(threshold))
        .select(
            *keys, start, end, whole_seconds_between(start, end).alias("gap_seconds")
        )
    )


def daily_peak_overlap(
    df: DataFrame, start_col: str, end_col: str, bucket_seconds: int = 900
) -> DataFrame:
    """Return the ``peak`` number of concurrent intervals per ``day`` and when it first occurred.

    Intervals are half-open, ``[start, end)``, and are split at midnight so that days are
    independent. Start (+1) and end (-1) events are netted per timestamp and summed within short
    time buckets, so each day's window partition has only one row per bucket.
    """
    start, end = col(start_col), col(end_col)
    segments_df = df.filter(start < end).select(
        start, end, explode(sequence(lit(0), datediff(end, start))).alias("_night")
    )
    midnight = timestamp_add("DAY", col("_night"), day_start(start))
    same_day_end = when(day_start(end) == midnight, end)
    events = stack(lit(2), greatest(start, midnight), lit(1), same_day_end, lit(-1))
    ts = col("at")
    changes_df = (
        segments_df.filter(midnight < end)
        .select(events.alias("at", "change"))
        .filter(ts.isNotNull())
        .groupBy(ts)
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {"day": ts.cast("date"), "slot": floor(epoch_seconds(ts) / bucket_seconds)}
        )
    )
    bucket_window = Window.partitionBy("day", "slot").orderBy(ts)
    earliest_peak = F.min(struct((-col("level")).alias("depth"), ts))
    buckets_df = (
        changes_df.withColumn("level", F.sum("change").over(bucket_window))
        .groupBy("day", "slot")
        .agg(F.sum("change").alias("change"), earliest_peak.alias("top"))
    )
    prior_total = F.sum("change").over(Window.partitionBy("day").orderBy("slot")) - col(
        "change"
    )
    return (
        buckets_df.select(
            "day", (prior_total - col("top.depth")).alias("level"), "top.at"
        )
        .groupBy("day")
        .agg(F.max("level").alias("peak"), earliest_peak["at"].alias("peak_at"))
    )
