"""Column profiling and bronze-to-silver reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, get, lit, stack, when
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
)

from tierwell.functions.names import column
from tierwell.operators.rules import Curation
from tierwell.periods import period_columns, period_index

# Each column is unpivoted into one of these typed slots to preserve precision and ordering.
_SLOT_TYPES = {
    "whole": "bigint",
    "fraction": "double",
    "time": "timestamp_ntz",
    "text": "string",
}


def _slot_for_type(dtype: DataType) -> str:
    if isinstance(dtype, IntegralType):
        return "whole"
    if isinstance(dtype, FractionalType):
        return "fraction"
    return "time" if isinstance(dtype, TimestampNTZType | DateType) else "text"


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row, null and exact distinct counts, plus min and max, per period and column.

    One scan unpivots all columns. Counts are partially aggregated and then shuffled by value,
    so no single task has to hold all the distinct values of a column.
    """
    stack_args = []
    for position, name in enumerate(columns):
        target_slot = _slot_for_type(df.schema[name].dataType)
        stack_args.append(lit(position))
        for slot, dtype in _SLOT_TYPES.items():
            stack_args.append(
                (column(name) if slot == target_slot else lit(None)).cast(dtype)
            )
    value_counts = (
        df.withColumn("_period", period_index())
        .select(
            "_period",
            stack(lit(len(columns)), *stack_args).alias("position", *_SLOT_TYPES),
        )
        .groupBy("_period", "position", *_SLOT_TYPES)
        .count()
    )
    numeric_value = coalesce("fraction", col("whole").cast("double"))
    is_null = numeric_value.isNull() & col("time").isNull() & col("text").isNull()
    metrics = {
        "row_count": F.sum("count"),
        "null_count": F.sum(when(is_null, col("count")).otherwise(0)),
        "distinct_count": count_if(~is_null),
        "min_number": F.min(numeric_value),
        "max_number": F.max(numeric_value),
        "min_time": F.min("time"),
        "max_time": F.max("time"),
    }
    return (
        value_counts.groupBy("_period", "position")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            *period_columns(col("_period")),
            get(lit(list(columns)), "position").alias("column_name"),
            *metrics,
        )
    )


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, curation: Curation, amount_col: str
) -> DataFrame:
    """Report both layers' row counts and amount totals, and rule failures, per bronze period.

    Each layer is aggregated independently, so a stale silver table shows up as a discrepancy.
    """
    period = period_index().alias("period")
    failures = curation.failures(bronze)
    bronze_totals = bronze.groupBy(period).agg(
        count("*").alias("bronze_rows"),
        F.sum(amount_col).alias("bronze_amount"),
        *(count_if(failed).alias(name) for name, failed in failures.items()),
    )
    silver_totals = silver.groupBy(period).agg(
        count("*").alias("silver_rows"), F.sum(amount_col).alias("silver_amount")
    )
    return (
        bronze_totals.join(silver_totals, "period", "left")
        .fillna(0, "silver_rows")
        .select(
            *period_columns(col("period")),
            "bronze_rows",
            "silver_rows",
            (col("bronze_rows") - col("silver_rows")).alias("rejected_rows"),
            *failures,
            "bronze_amount",
            "silver_amount",
        )
    )
