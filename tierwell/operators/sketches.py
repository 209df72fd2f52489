"""Fixed-size sketches per period that can be merged over longer ranges without rescanning data.

Each task aggregates its own rows, so only the sketches are shuffled. A reload overwrites only
the sketches of the reloaded periods.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    nanvl,
    when,
    xxhash64,
)

from tierwell.periods import PERIOD_COLUMNS

# Sketch sizes. They give a rank error of about 0.3%, a standard error of about 0.8% on
# distinct counts, and item counts that are off by at most 0.05% of all rows.
QUANTILE_SKETCH_SIZE = 1024
DISTINCT_SKETCH_BITS = 14
FREQUENT_ITEMS_TRACKED = 6000


def _sketch_by_period(df: DataFrame, sketch: Column) -> DataFrame:
    grouped = df.groupBy(*PERIOD_COLUMNS)
    return grouped.agg(count("*").alias("row_count"), sketch.alias("sketch"))


def _roll_up(sketches_df: DataFrame, merged_sketch: Column) -> DataFrame:
    all_years = grouping("year") == 1
    all_months = grouping("month") == 1
    grain = when(all_years, "all").when(all_months, "year").otherwise("month")
    return sketches_df.rollup(*PERIOD_COLUMNS).agg(
        grain.alias("grain"),
        F.sum("row_count").alias("row_count"),
        merged_sketch.alias("sketch"),
    )


def build_quantile_sketches(df: DataFrame, value_col: str) -> DataFrame:
    """Build a KLL sketch per period. NaN is mapped to infinity, as the sketch would skip it."""
    value = nanvl(col(value_col), lit(math.inf))
    sketch = kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE)
    return _sketch_by_period(df.filter(col(value_col).isNotNull()), sketch)


def estimate_quantiles(
    sketches_df: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate quantiles, one column each, per month, per year and overall (``grain``)."""
    merged_df = _roll_up(
        sketches_df, kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    )
    estimates = (
        kll_sketch_get_quantile_double("sketch", lit(quantile)).alias(name)
        for name, quantile in quantiles.items()
    )
    return merged_df.select("grain", *PERIOD_COLUMNS, "row_count", *estimates)


def build_distinct_sketches(df: DataFrame, *columns: str) -> DataFrame:
    """Build a HyperLogLog sketch per period of the value combinations in non-null ``columns``."""
    return _sketch_by_period(
        df, hll_sketch_agg(xxhash64(*columns), DISTINCT_SKETCH_BITS)
    )


def estimate_distinct(sketches_df: DataFrame) -> DataFrame:
    """Estimate ``distinct_count`` per month, per year and overall (``grain``)."""
    merged_df = _roll_up(sketches_df, hll_union_agg("sketch"))
    estimate = hll_sketch_estimate("sketch").alias("distinct_count")
    return merged_df.select("grain", *PERIOD_COLUMNS, "row_count", estimate)


def build_frequent_item_sketches(df: DataFrame, item: Column) -> DataFrame:
    """Build a frequent-items sketch per period."""
    sketch = call_function("approx_top_k_accumulate", item, lit(FREQUENT_ITEMS_TRACKED))
    return _sketch_by_period(df, sketch)


def estimate_frequent_items(sketches_df: DataFrame, min_share: float) -> DataFrame:
    """Return each year's items whose ``estimate`` is at least ``min_share`` of ``row_count``."""
    max_items = lit(FREQUENT_ITEMS_TRACKED)
    yearly_df = sketches_df.groupBy("year").agg(
        F.sum("row_count").alias("row_count"),
        call_function("approx_top_k_combine", col("sketch"), max_items).alias("sketch"),
    )
    items = inline(call_function("approx_top_k_estimate", col("sketch"), max_items))
    estimates_df = yearly_df.select(
        "year", items.alias("item", "estimate"), "row_count"
    )
    return estimates_df.filter(col("estimate") >= min_share * col("row_count"))
