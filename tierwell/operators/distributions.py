"""Exact order statistics that never sort a whole group in one task.

Values are bucketed into blocks by their square root, so both the number of blocks and the number
of distinct integers per block grow only with the square root of the largest value. Cumulative
counts are computed across blocks, then separately within each block.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    lit,
    rint,
    signum,
    sqrt,
    stack,
    when,
)

from tierwell.operators.joins import join_computed
from tierwell.periods import period_columns, period_index
from tierwell.tables.scratch import materialize, materialize_with_metric

# Approximate limit on the distinct values one task ranks per group, regardless of row count.
MAX_RANKED_VALUES = 2**18


def _block(value: Column) -> Column:
    """Map a value to its block, preserving sort order even for infinities and NaN."""
    return rint(signum(value) * sqrt(F.abs(value.cast("double"))))


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: Mapping[str, int],
    min_count: int = 1,
) -> DataFrame:
    """Compute ``value_count`` and percentiles for each group of at least ``min_count`` integers.

    Uses the nearest-rank method without interpolation: percentile ``p`` of ``n`` values is the
    value at rank ``ceil(p * n / 100)``. Rows with a null key or value are excluded.

    The input is scanned once to build a histogram per group. If there are too many distinct
    values for one task to rank, only the blocks containing a requested percentile are ranked.
    """
    has_no_nulls = reduce(
        operator.and_, (col(name).isNotNull() for name in (*keys, value))
    )
    histogram, num_distinct = materialize_with_metric(
        rows.filter(has_no_nulls)
        .groupBy(*keys, value)
        .agg(F.count("*").alias("_rows")),
        approx_count_distinct(value),
    )
    if num_distinct <= MAX_RANKED_VALUES:
        ranked = _with_cumulative_counts(histogram, keys, value)
    else:
        ranked = _ranked_near_percentiles(histogram, keys, value, percents.values())
    percentiles = (
        F.min(when(_contains_percentile(percent), col(value))).alias(name)
        for name, percent in percents.items()
    )
    eligible = ranked.filter(col("value_count") >= min_count)
    return eligible.groupBy(*keys, "value_count").agg(*percentiles)


def _with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Add the group total (``value_count``) and exclusive running sum (``_below``) of ``_rows``."""
    window = Window.partitionBy(*keys)
    row_count = col("_rows")
    count_below = F.sum(row_count).over(window.orderBy(order)) - row_count
    return counts.withColumns(
        {"_below": count_below, "value_count": F.sum(row_count).over(window)}
    )


def _contains_percentile(percent: int) -> Column:
    """Check whether the percentile falls within a histogram entry's rank range."""
    scaled_rank = greatest(col("value_count") * percent, lit(1))
    count_below = col("_below")
    return (count_below * 100 < scaled_rank) & (
        scaled_rank <= (count_below + col("_rows")) * 100
    )


def _ranked_near_percentiles(
    histogram: DataFrame, keys: Sequence[str], value: str, percents: Iterable[int]
) -> DataFrame:
    """Like ``_with_cumulative_counts``, but return only entries in blocks with a percentile."""
    histogram = histogram.withColumn("_block", _block(col(value)))
    row_count = col("_rows")
    blocks = histogram.groupBy(*keys, "_block").agg(F.sum(row_count).alias("_rows"))
    target_blocks = _with_cumulative_counts(blocks, keys, "_block").filter(
        reduce(operator.or_, map(_contains_percentile, percents))
    )
    offset_in_block = (
        F.sum(row_count).over(Window.partitionBy(*keys, "_block").orderBy(value))
        - row_count
    )
    return (
        join_computed(histogram, target_blocks.drop("_rows"), [*keys, "_block"])
        .repartition(*keys)
        .withColumn("_below", col("_below") + offset_in_block)
    )


def drift_between_periods(rows: DataFrame, value: str, unit: float = 0.01) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive calendar months.

    Returns ``year, month, row_count, previous_rows, ks_distance`` where both months have rows.
    ``unit`` is the typical spacing between values; it affects block sizes but not the result.
    """
    period = col("period")
    count = col("count")
    zero = lit(0).cast("bigint")
    histogram = materialize(
        rows.filter(col(value).isNotNull())
        .groupBy(period_index().alias("period"), col(value).alias("value"))
        .count()
    )
    stacked_counts = stack(lit(2), period, count, zero, period + 1, zero, count)
    value_counts = histogram.select(
        "value",
        _block(col("value") / unit).alias("block"),
        stacked_counts.alias("period", "new", "old"),
    )

    period_window = Window.partitionBy("period")
    block_sizes = (F.sum(side).alias(side) for side in ("new", "old"))
    blocks = value_counts.groupBy("period", "block").agg(*block_sizes)
    for side in ("new", "old"):
        count_below = F.sum(side).over(period_window.orderBy("block")) - col(side)
        total = F.sum(side).over(period_window)
        blocks = blocks.withColumns(
            {f"{side}_rows": total, f"{side}_below": count_below}
        )
    blocks = blocks.filter("new_rows > 0 AND old_rows > 0").drop("new", "old")

    def empirical_cdf(side: str) -> Column:
        running_count = F.sum(side).over(
            Window.partitionBy("period", "block").orderBy("value")
        )
        return (col(f"{side}_below") + running_count) / col(f"{side}_rows")

    return (
        value_counts.join(blocks, ["period", "block"])
        .withColumn("distance", F.abs(empirical_cdf("new") - empirical_cdf("old")))
        .groupBy(*period_columns(period), "new_rows", "old_rows")
        .agg(F.max("distance").alias("ks_distance"))
        .withColumnsRenamed({"new_rows": "row_count", "old_rows": "previous_rows"})
    )
