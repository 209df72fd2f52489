"""Deterministic, size-limited sampling of classifier training data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tierwell.llm.columns import deterministic_uniform

# One pass finds enough distinct rows unless three quarters of all rows are duplicates.
_OVERSAMPLING_FACTOR = 4


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Add a hash column, ``draw``, and return up to ``size`` distinct rows where it is lowest.

    Rows are filtered before the shuffle, and only the remaining hashes are sorted. If duplicates
    leave too few rows, the sampling fraction is increased, so duplicates do not affect the sample.
    """
    hashed = df.withColumn("draw", deterministic_uniform(*df.columns))
    fraction = size / max(df.count(), size + 1)
    n_sampled = 0
    cutoff = None
    while n_sampled < size and fraction < 1:
        fraction *= _OVERSAMPLING_FACTOR
        lowest = (
            hashed.select("draw")
            .filter(col("draw") < fraction)
            .distinct()
            .orderBy("draw")
        )
        n_sampled, cutoff = lowest.limit(size).agg(count("*"), F.max("draw")).first()
    return hashed.filter(col("draw") <= (cutoff or 0.0)).distinct()
