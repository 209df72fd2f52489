"""Many-to-one joins that handle skewed join keys.

Adaptive query execution detects skew from shuffle size, and can miss it because identical rows
compress so well. These joins therefore either broadcast or detect and salt hot keys themselves.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tierwell.functions.names import column, quoted
from tierwell.tables.scratch import materialize_with_metric

MAX_BROADCAST_BYTES = 64 * 2**20

# Keys above this fraction of all rows are hot, and are salted across up to HOT_KEY_SPLITS tasks.
HOT_KEY_THRESHOLD = 0.002
HOT_KEY_SPLITS = 4096

_SALT = "_salt"


def can_broadcast(df: DataFrame) -> bool:
    """Check whether the DataFrame's estimated size is within the broadcast limit."""
    (size_bytes,) = df.agg(_estimate_size_bytes(df)).first()
    return size_bytes <= MAX_BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    is_small: bool | None = None,
) -> DataFrame:
    """Inner or left join to a lookup table that is cheap to rescan.

    The lookup is broadcast if it is small enough; pass ``is_small`` to reuse an earlier
    ``can_broadcast`` result. Otherwise both sides are shuffled, with hot keys salted by
    partition ID.
    """
    if can_broadcast(lookup) if is_small is None else is_small:
        return rows.join(broadcast(lookup), list(keys), how)
    rows, lookup = _salt_hot_keys(rows, lookup, keys, spark_partition_id())
    return rows.join(lookup, [*keys, _SALT], how).drop(_SALT)


def join_computed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``join_lookup``, but first materialize and measure an expensive lookup in one pass."""
    lookup, size_bytes = materialize_with_metric(lookup, _estimate_size_bytes(lookup))
    return join_lookup(rows, lookup, keys, how, size_bytes <= MAX_BROADCAST_BYTES)


def null_safe_anti_join(
    rows: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    salt_expr: Column | None = None,
) -> DataFrame:
    """Return the rows whose key has no match in ``other_df``, using null-safe equality.

    ``other_df`` is reduced to its distinct keys before the shuffle. If keys repeat in ``rows``,
    pass a numeric ``salt_expr`` that varies within a key and is stable across task retries.
    """
    other_keys = other_df.select(*map(quoted, keys)).distinct()
    if salt_expr is not None:
        rows, other_keys = _salt_hot_keys(rows, other_keys, keys, salt_expr)
    conditions = [
        column(key).eqNullSafe(column(f"_other_{key}")) for key in other_keys.columns
    ]
    other_keys = other_keys.toDF(*(f"_other_{key}" for key in other_keys.columns))
    return rows.join(other_keys, conditions, "left_anti").drop(_SALT)


def _estimate_size_bytes(df: DataFrame) -> Column:
    """Estimate size as 8 bytes per row and per field, plus the length of non-numeric values."""
    lengths = (
        f"coalesce(octet_length(CAST({quoted(field.name)} AS STRING)), 0)"
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    )
    row_bytes = " + ".join([f"{8 * (len(df.columns) + 1)}L", *lengths])
    return expr(f"coalesce(sum({row_bytes}), 0)")


def _salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_expr: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys using ``salt_expr``, and replicate their lookup rows for every salt value."""
    key_hash = xxhash64(
        *(column(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    is_hot = key_hash.isin(_find_hot_values(rows, key_hash))
    row_salt = when(is_hot, pmod(salt_expr, lit(HOT_KEY_SPLITS))).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot, HOT_KEY_SPLITS - 1).otherwise(0))
    return rows.withColumn(_SALT, row_salt), lookup.withColumn(
        _SALT, explode(all_salts)
    )


def _find_hot_values(rows: DataFrame, value: Column) -> list[int]:
    """Find hot values with a bounded-size top-k sketch, which avoids shuffling rows."""
    max_hot_keys = math.ceil(1 / HOT_KEY_THRESHOLD)
    top_k = call_function(
        "approx_top_k", value, lit(max_hot_keys), lit(10 * max_hot_keys)
    )
    total, top_items = rows.agg(F.count("*"), top_k).first()
    return [
        item
        for item, count in top_items
        if count > max(total * HOT_KEY_THRESHOLD, HOT_KEY_SPLITS)
    ]
