"""Deterministic, hash-based sampling of stored rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tierwell.functions.names import quoted
from tierwell.operators.changes import split_duplicate_candidates, row_hash
from tierwell.periods import LOAD_TIMESTAMP_COLUMN

_HASH_RANGE = 2**40
_COPIES_PER_BATCH = 2**16


def position_hash(seed: int = 0) -> Column:
    """Hash a row's storage location: its period, file name and Parquet row index.

    Unlike ``rand`` it does not depend on how files are split into tasks, and unlike a content
    hash it distinguishes duplicate rows. The rows must come from a file scan with no shuffle.
    """
    return xxhash64(
        lit(seed), "year", "month", "_metadata.file_name", "_metadata.row_index"
    )


def sample_rows(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample each row independently with probability ``fraction``.

    Selection is based on a hash of the row's values, excluding the load timestamp, and its index
    among its duplicates. The sample is reproducible regardless of file layout or load time.
    """
    content_hash = row_hash(
        [name for name in df.columns if name != LOAD_TIMESTAMP_COLUMN]
    )
    names = [quoted(name) for name in df.columns]
    unique_df, candidates_df = split_duplicate_candidates(df, df.columns)
    batch_end = least(col("_first") + _COPIES_PER_BATCH - 1, col("_copies"))
    indexed_df = (
        candidates_df.groupBy(*names)
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_first", explode(sequence(lit(1), "_copies", lit(_COPIES_PER_BATCH)))
        )
        .hint("rebalance")
        .select(*names, explode(sequence("_first", batch_end)).alias("_copy"))
        .union(unique_df.select(*names, lit(1)))
    )
    sample_hash = pmod(xxhash64(lit(seed), content_hash, "_copy"), lit(_HASH_RANGE))
    return indexed_df.filter(sample_hash < fraction * _HASH_RANGE).drop("_copy")
