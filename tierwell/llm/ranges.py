"""Globally ordered operations, range-partitioned so that no single task processes all rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    lead,
    lit,
    lpad,
    pmod,
    struct,
    when,
    xxhash64,
)

from tierwell.llm.columns import deterministic_uniform, unwrap_row

_LONG = np.iinfo(np.int64)
_SAMPLES_PER_RANGE = 100


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add or replace ``next_text`` with the next row's text by id, wrapping around at the end.

    Null ids sort first, and ties are broken by text hash. Rows are range-partitioned on sampled
    keys. Boundary rows are replicated to the previous partition, so text is shuffled only once.
    """
    unsigned_id = col("doc_id").cast("long").bitwiseXOR(int(_LONG.min))
    sort_key = concat(
        coalesce(_to_padded_hex(unsigned_id), lit("-")),
        _to_padded_hex(xxhash64("text")),
    )
    rows = docs.select(sort_key.alias("key"), struct("*").alias("row"))

    target_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_key, n_rows = rows.agg(F.min("key"), count("*")).first()
    sample = rows.select("key").filter(
        deterministic_uniform("key") * n_rows < target_partitions * _SAMPLES_PER_RANGE
    )
    sampled_keys = sorted(row.key for row in sample.distinct().collect())
    lower_bounds = [
        min_key or "",
        *sampled_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE],
    ]

    replica_flags = when(col("key").isin(lower_bounds), lit([False, True])).otherwise(
        lit([False])
    )
    partition_id = pmod(
        col("home") - col("is_guest").cast("int"), lit(len(lower_bounds))
    )
    next_text = lead("row.text").over(
        Window.partitionBy("range").orderBy("is_guest", "key")
    )
    paired = (
        rows.withColumn("home", _range_index(col("key"), lower_bounds[1:]))
        .withColumn("is_guest", explode(replica_flags))
        .withColumn("range", partition_id)
        .repartitionById(len(lower_bounds), "range")
        .withColumn("next_text", next_text)
        .filter("NOT is_guest")
    )
    return unwrap_row(paired, {"next_text": col("next_text")})


def _range_index(key: Column, boundaries: Sequence[str]) -> Column:
    """Return the number of sorted boundaries at or below ``key``, which must be non-null ASCII."""

    @arrow_udf("int")
    def search_boundaries(keys: pa.Array) -> pa.Array:
        keys = keys.to_numpy(zero_copy_only=False)
        return pa.array(
            np.searchsorted(np.array(boundaries, object), keys, "right"), pa.int32()
        )

    return search_boundaries(key)


def _to_padded_hex(value: Column) -> Column:
    return lpad(F.hex(value), 16, "0")
