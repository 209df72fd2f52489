"""Mix sources to target weights with Pareto order sampling, using only DataFrame functions.

A source with a sampling factor of 1.6 contributes one full copy of every document. The remaining
0.6 is a fixed-size sample with inclusion probabilities proportional to word count, capped at 1.
Documents are ranked by the odds of a uniform draw divided by their inclusion odds, and the lowest
ranks are selected (Rosén, 1997). Sampling is stratified by length with a fixed size per stratum,
and the longest documents are selected deterministically. This keeps word counts close to the
target even for small sources, at the cost of biasing the fractional copy towards long documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    log2,
    sqrt,
    struct,
    try_divide,
    when,
)

from tierwell.errors import InvalidArgumentError
from tierwell.llm.columns import (
    null_safe_key,
    text_or_empty,
    deterministic_uniform,
    unwrap_row,
    word_count,
)
from tierwell.operators.joins import can_broadcast, join_lookup
from tierwell.tables.scratch import materialize

STRATA_PER_DOUBLING = 2

_STRATUM_COLUMNS = ["group", "stratum"]


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` from ``cycle`` to each ``source`` in code point order, nulls last."""
    position = F.row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(weight) for weight in cycle])[position % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add or replace ``size``, ``source_size``, ``target`` and ``copies`` on every row.

    ``budget`` times the total word count is split across sources by ``weights``. Each source is
    capped at ``max_copies`` times its own word count, and the excess is redistributed. Null is
    treated as a regular source; sources without a positive weight get no copies. Null or blank
    texts have size 0 and get only their source's full copies. Rows with the same id, text and
    source are sampled as one unit. The result is deterministic for a given input and seed,
    regardless of row order or partitioning.

    Sampling uses only each document's size and random draw. The result is joined back as a cutoff
    per stratum, so text is not shuffled unless there are too many sources to broadcast.
    """
    if budget < 0 or max_copies < 1:
        raise InvalidArgumentError(
            "the budget must not be negative, and at least one copy must be allowed"
        )
    rows = docs.select(
        _source_group_key(),
        word_count(text_or_empty()).alias("size"),
        deterministic_uniform(lit(seed), "doc_id", "text").alias("draw"),
        struct("*").alias("row"),
    ).withColumn("stratum", floor(log2(col("size") + 1) * STRATA_PER_DOUBLING))
    units = materialize(
        rows.groupBy(*_STRATUM_COLUMNS, "size", "draw").agg(
            F.sum("size").alias("words")
        )
    )
    designs = materialize(_build_sampling_designs(units, weights, budget, max_copies))
    use_broadcast = can_broadcast(designs)
    cutoffs = _compute_rank_cutoffs(
        join_lookup(units, designs, _STRATUM_COLUMNS, is_small=use_broadcast),
        use_broadcast,
    )
    sampling_plans = materialize(designs.join(cutoffs, _STRATUM_COLUMNS, "left"))

    is_sampled = when(_inclusion_probability() >= 1, True).when(
        _inclusion_probability() > 0, _sampling_rank() <= col("cutoff")
    )
    copies = col("whole") + coalesce(is_sampled.cast("int"), lit(0))
    added_columns = {name: col(name) for name in ("size", "source_size", "target")}
    rows = join_lookup(
        rows, sampling_plans, _STRATUM_COLUMNS, "left", is_small=use_broadcast
    )
    return unwrap_row(rows, {**added_columns, "copies": copies})


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, replicating each row by its ``allocate_copies`` count."""
    wrapped = docs.select("doc_id", "text", "source", struct("*").alias("original"))
    allocated = allocate_copies(wrapped, weights, budget, max_copies, seed)
    exploded_copies = explode(array_repeat(lit(True), col("copies")))
    return allocated.select("original", exploded_copies).select("original.*")


def _source_group_key() -> Column:
    return null_safe_key(col("source")).alias("group")


def _inclusion_probability() -> Column:
    return least(col("size") * col("rate"), lit(1.0))


def _sampling_rank() -> Column:
    """Return the log odds ratio of the uniform draw to the inclusion probability."""
    draw = col("draw")
    probability = _inclusion_probability()
    return log(draw) - log1p(-draw) - log(probability) + log1p(-probability)


def _with_water_filling_level(
    df: DataFrame,
    partition_cols: Sequence[str],
    amount: Column,
    weight: Column,
    capacity: Column,
) -> DataFrame:
    """Add the ``level`` at which ``least(level * weight, capacity)`` sums to ``amount``.

    Rows saturate in order of capacity / weight. Each row's candidate level assumes that only the
    preceding rows are saturated. It never overestimates, and is exact for the first unsaturated row.
    """
    saturation_window = Window.partitionBy(*partition_cols).orderBy(
        try_divide(capacity, weight), weight
    )
    usable_capacity = when(weight > 0, capacity).otherwise(0)
    prior_capacity = (
        F.sum(usable_capacity).over(
            saturation_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        - usable_capacity
    )
    prior_weight = (
        F.sum(weight).over(saturation_window.rowsBetween(Window.unboundedPreceding, 0))
        - weight
    )
    partition_window = Window.partitionBy(*partition_cols)
    level = try_divide(
        amount - prior_capacity, F.sum(weight).over(partition_window) - prior_weight
    )
    max_level = coalesce(F.max("level").over(partition_window), lit(0.0))
    return df.withColumn("level", level).withColumn("level", max_level)


def _build_sampling_designs(
    units: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each stratum's sample size and its source's target, full copies and per-word rate.

    Windows run over aggregates: one row per source, or per distinct document length in a source.
    """
    sizes = units.groupBy(*_STRATUM_COLUMNS, "size").agg(
        F.sum("words").alias("words"), count("*").alias("units")
    )
    weights = weights.groupBy(_source_group_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = (
        sizes.groupBy("group")
        .agg(F.sum("words").alias("source_size"))
        .join(weights, "group", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
        .withColumn(
            "wanted", F.sum("source_size").over(Window.partitionBy()) * float(budget)
        )
    )
    weight = col("weight")
    capacity = col("source_size") * max_copies
    full_copies = floor(coalesce(try_divide("target", "source_size"), lit(0.0))).cast(
        "int"
    )
    targets = (
        _with_water_filling_level(sources, [], col("wanted"), weight, capacity)
        .select(
            "group",
            "source_size",
            least(col("level") * weight, capacity).alias("target"),
        )
        .withColumn("whole", full_copies)
    )
    remainder = col("target") - col("whole") * col("source_size")
    words = col("words").cast("double")
    sizes = _with_water_filling_level(
        sizes.join(targets, "group"), ["group"], remainder, words * col("size"), words
    )
    # Round the running total, longest stratum first, so each stratum offsets earlier rounding error.
    expected_size = F.sum(
        when(
            _inclusion_probability() < 1, col("units") * _inclusion_probability()
        ).otherwise(0)
    )
    running_total = F.sum("expected").over(
        Window.partitionBy("group").orderBy(desc("stratum"))
    )
    return (
        sizes.withColumnRenamed("level", "rate")
        .groupBy(*targets.columns, "rate", "stratum")
        .agg(expected_size.alias("expected"), sqrt(F.sum("units")).alias("resolution"))
        .withColumn(
            "sample_size",
            F.round(running_total) - F.round(running_total - col("expected")),
        )
    )


def _compute_rank_cutoffs(units: DataFrame, use_broadcast: bool) -> DataFrame:
    """Return the rank of the last sampled unit in each stratum.

    Ranks are bucketed and counted, and only the bucket containing the cutoff is sorted. Both the
    number and size of the buckets grow with the square root of the stratum's document count.
    """
    ranked = units.filter(
        (_inclusion_probability() > 0) & (_inclusion_probability() < 1)
    ).select(
        *_STRATUM_COLUMNS,
        "sample_size",
        _sampling_rank().alias("cutoff"),
        floor(_sampling_rank() * col("resolution")).alias("cell"),
    )
    prior_count = F.sum("count").over(
        Window.partitionBy(_STRATUM_COLUMNS).orderBy("cell")
    ) - col("count")
    cutoff_buckets = (
        ranked.groupBy(*_STRATUM_COLUMNS, "sample_size", "cell")
        .count()
        .select(
            *_STRATUM_COLUMNS,
            "cell",
            "count",
            (col("sample_size") - prior_count).alias("missing"),
        )
        .filter("missing BETWEEN 1 AND count")
    )
    row_number = F.row_number().over(
        Window.partitionBy(_STRATUM_COLUMNS).orderBy("cutoff")
    )
    return (
        join_lookup(
            ranked, cutoff_buckets, [*_STRATUM_COLUMNS, "cell"], is_small=use_broadcast
        )
        .withColumn("place", row_number)
        .filter("place = missing")
        .select(*_STRATUM_COLUMNS, "cutoff")
    )
