"""Helpers that summarize lake contents for job output."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tierwell.datasets.taxi import AMOUNT_VIEW, PASSENGERS_VIEW
from tierwell.periods import PERIOD_COLUMNS, LOAD_TIMESTAMP_COLUMN


def union_with_labels(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames by column name, prepending a column with each one's label."""
    labeled_dfs = (
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def summarize_loads(
    df: DataFrame, *extra_aggs: Column, by: str = LOAD_TIMESTAMP_COLUMN
) -> DataFrame:
    """Return the row count and total amount per period and load."""
    return df.groupBy(*PERIOD_COLUMNS, by).agg(
        count("*").alias("row_count"),
        F.sum("total_amount").alias("amount_sum"),
        *extra_aggs,
    )


def union_gold_views(views: Mapping[str, DataFrame]) -> DataFrame:
    """Union both taxi views into one schema: ``view_name, bucket, des_am_pm, mean_value, dat_import``."""
    null_label = lit(None).cast("string")
    amounts_df = views[AMOUNT_VIEW].select(
        lit(AMOUNT_VIEW),
        "des_mes",
        null_label,
        "val_media_total_mes",
        LOAD_TIMESTAMP_COLUMN,
    )
    passengers_df = views[PASSENGERS_VIEW].select(
        lit(PASSENGERS_VIEW),
        "num_horas",
        "des_am_pm",
        "val_media_passageiros_hora",
        LOAD_TIMESTAMP_COLUMN,
    )
    combined_df = amounts_df.union(passengers_df)
    return combined_df.toDF(
        "view_name", "bucket", "des_am_pm", "mean_value", LOAD_TIMESTAMP_COLUMN
    )
