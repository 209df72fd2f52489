"""Change detection and deduplication for rows that have no unique key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, xxhash64

from tierwell.functions.names import column, quoted
from tierwell.operators.joins import join_computed, join_lookup
from tierwell.periods import Period, period_columns, period_index


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ, with ``old_copies`` and ``new_copies``.

    Aggregating the union avoids an outer join and combines duplicates before the shuffle.
    """
    combined = old_df.withColumn("_is_new", lit(False))
    combined = combined.unionByName(new_df.withColumn("_is_new", lit(True)))
    is_new = col("_is_new")
    return (
        combined.groupBy(*map(quoted, old_df.columns))
        .agg(
            count_if(~is_new).alias("old_copies"), count_if(is_new).alias("new_copies")
        )
        .filter(col("old_copies") != col("new_copies"))
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Hash the columns so that rows in the same ``groupBy`` group get the same hash.

    Null flags are included because ``xxhash64`` skips nulls and would ignore their position.
    """
    values = [column(name) for name in columns]
    return xxhash64(*values, *map(isnull, values))


def find_differing_periods(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> list[Period]:
    """Find periods whose row count or checksum of ``columns`` differs, without shuffling rows."""
    signed_dfs = (
        df.select(
            period_index().alias("period"),
            lit(sign).alias("sign"),
            row_hash(columns).cast("decimal(19, 0)").alias("hash"),
        )
        for df, sign in ((old_df, -1), (new_df, 1))
    )
    differs = (F.sum("sign") != 0) | (F.sum(col("sign") * col("hash")) != 0)
    periods = DataFrame.union(*signed_dfs).groupBy("period").agg(differs).collect()
    return sorted(
        Period.from_index(index) for index, is_different in periods if is_different
    )


def semi_join_by_hash(
    df: DataFrame, other_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Semi-join on a hash of ``columns``. Hash collisions can cause rare false positives.

    If ``other_df`` is small, its hashes are broadcast and ``df`` is filtered without a shuffle.
    """
    join_key = row_hash(columns).alias("_hash")
    other_hashes = other_df.select(join_key).distinct()
    return join_lookup(df.select("*", join_key), other_hashes, ["_hash"]).drop("_hash")


def split_duplicate_candidates(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into unique rows and possible duplicates, shuffling only hashes to detect them."""
    hashed = df.withColumn("_hash", row_hash(columns))
    duplicate_hashes = (
        hashed.groupBy("_hash").agg(count("*").alias("_rows")).filter("_rows > 1")
    )
    flagged = join_computed(hashed, duplicate_hashes, ["_hash"], "left")
    unique_df = flagged.filter("_rows IS NULL")
    candidates_df = flagged.filter("_rows IS NOT NULL")
    return unique_df.drop("_hash", "_rows"), candidates_df.drop("_hash", "_rows")


def deduplicate_keep_earliest(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``columns``, keeping the earliest period and the row count as ``copies``.

    Unique rows stay in their partitions, and duplicate candidates are rebalanced by period.
    """
    names = [quoted(name) for name in columns]
    unique_df, candidates_df = split_duplicate_candidates(df, columns)
    deduped = candidates_df.groupBy(*names).agg(
        F.min(period_index()).alias("_first"), count("*").alias("copies")
    )
    combined = deduped.hint("rebalance", "_first").union(
        unique_df.select(*names, period_index(), lit(1))
    )
    return combined.select(
        *names, *period_columns(col("_first"), padded=True), "copies"
    )
