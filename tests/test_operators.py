"""Test the generic operators against brute-force results on small random datasets."""

import itertools
import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tests.support import parse_timestamp, collect_sorted_rows
from tierwell import Period
from tierwell.operators import distributions, sketches
from tierwell.operators.clustering import k_means
from tierwell.operators.distributions import drift_between_periods, exact_percentiles
from tierwell.operators.graph import page_rank, shortest_paths
from tierwell.operators.sampling import sample_rows
from tierwell.operators.timeline import daily_peak_overlap, find_time_gaps
from tierwell.plans.derived import DerivedTable
from tierwell.session import create_metadata_df, settings
from tierwell.tables.scratch import materialize
from tierwell.tables.table import PeriodTable

MIDNIGHT = parse_timestamp("1969-12-30")


@pytest.fixture(params=[1, 2])
def chance(request):
    return random.Random(request.param)


@pytest.mark.parametrize("most_ranked", [0, 1_000], ids=["by blocks", "at once"])
def test_exact_percentiles_match_nearest_rank(spark, chance, monkeypatch, most_ranked):
    monkeypatch.setattr(distributions, "MAX_RANKED_VALUES", most_ranked)
    edge_values = [0, -1, 2**63 - 1, -(2**63), None]
    groups = {
        size: [
            chance.choice([chance.randint(-90, 900), *edge_values]) for _ in range(size)
        ]
        for size in (1, 2, 3, 4, 10, 20, 70, 301)
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    percentiles = {f"p{percent}": percent for percent in (0, 25, 50, 90, 100)}
    expected = []
    for key, values in groups.items():
        sorted_values = sorted(value for value in values if value is not None)
        ranks = [
            max(-(-len(sorted_values) * percent // 100), 1)
            for percent in percentiles.values()
        ]
        if len(sorted_values) >= 2:
            expected.append(
                (key, len(sorted_values), *(sorted_values[rank - 1] for rank in ranks))
            )
    df = materialize(
        create_metadata_df(
            spark, [*rows, (None, 1), (None, 2)], "key int, value bigint"
        )
    )
    result_df = exact_percentiles(df, ["key"], "value", percentiles, min_count=2)
    assert collect_sorted_rows(result_df) == expected
    assert set(result_df.inputFiles()).isdisjoint(df.inputFiles())


def test_drift_matches_kolmogorov_smirnov_statistic(spark, chance):
    values = [-5.5, -0.0, 0.0, 0.01, 0.011, 7.25, 1e300, math.inf, -math.inf, math.nan]
    values_by_period = {
        period: np.sort([chance.choice(values) for _ in range(size)])
        for period, size in (((2022, 12), 40), ((2023, 1), 25), ((2023, 3), 10))
    }
    rows = [
        (*period, value)
        for period in values_by_period
        for value in values_by_period[period]
    ]
    previous_cdf, current_cdf = (
        np.searchsorted(values_by_period[period], values, "right")
        / len(values_by_period[period])
        for period in ((2022, 12), (2023, 1))
    )
    result_df = drift_between_periods(
        create_metadata_df(spark, rows, "year int, month int, x double"), "x"
    )
    assert collect_sorted_rows(result_df) == [
        (2023, 1, 25, 40, pytest.approx(np.abs(current_cdf - previous_cdf).max()))
    ]


def test_find_time_gaps_returns_gaps_longer_than_threshold(spark, chance):
    threshold = timedelta(hours=6)
    microsecond = timedelta(microseconds=1)
    deltas = [
        timedelta(0),
        microsecond,
        threshold / 2,
        threshold,
        threshold + microsecond,
        threshold * 9,
    ]
    timestamps = list(
        itertools.accumulate(chance.choices(deltas, k=60), initial=MIDNIGHT)
    )
    expected = [
        (1, start, end, (end - start) // timedelta(seconds=1))
        for start, end in itertools.pairwise(timestamps)
        if end - start > threshold
    ]
    rows = [(1, timestamp) for timestamp in timestamps] + [(2, MIDNIGHT), (1, None)]
    df = create_metadata_df(spark, rows, "key int, time timestamp_ntz")
    assert (
        collect_sorted_rows(find_time_gaps(df, ["key"], "time", threshold)) == expected
    )


def test_daily_peak_overlap_matches_brute_force_count(spark, chance):
    intervals = [
        (start, start + chance.choice([-1, 0, 1, 2, 12, 144, 144 - start % 144, 400]))
        for start in chance.choices([*range(130, 160), 1000, 1008], k=40)
    ]

    def to_timestamp(step):
        return MIDNIGHT + timedelta(minutes=10 * step)

    peaks = {}
    for step in range(1500):
        overlap_count, day = (
            sum(start <= step < end for start, end in intervals),
            to_timestamp(step).date(),
        )
        if overlap_count > peaks.get(day, (0,))[0]:
            peaks[day] = (overlap_count, to_timestamp(step))
    rows = [(to_timestamp(start), to_timestamp(end)) for start, end in intervals] + [
        (None, MIDNIGHT)
    ]
    df = create_metadata_df(spark, rows, "opens timestamp_ntz, closes timestamp_ntz")
    result = collect_sorted_rows(daily_peak_overlap(df, "opens", "closes"))
    assert result == [(day, *peak) for day, peak in peaks.items()]


@pytest.mark.parametrize(
    "edges",
    [
        [(0, 0, 3)],
        [(0, 1, 1), (0, 2, 9), (0, 3, 1)],
        [(0, 1, 2), (1, 1, 1), (1, 2, 5), (2, 0, 1), (2, 1, 1), (3, 0, 1), (2, 4, 1)],
        [],
    ],
    ids=["one loop", "mostly dead ends", "mixed", "empty"],
)
def test_page_rank_converges_to_fixed_point(spark, edges):
    edges_df = create_metadata_df(
        spark, edges, "source bigint, target bigint, weight bigint"
    )
    scores = dict(page_rank(edges_df).collect())
    assert scores.keys() == {node for edge in edges for node in edge[:2]}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    for node, score in scores.items():
        incoming_rank = sum(
            scores[a] * weight / out_weights[a] for a, b, weight in edges if b == node
        )
        incoming_rank += sum(
            scores[other] for other in scores if not out_weights[other]
        ) / len(scores)
        assert score == pytest.approx(
            0.15 / len(scores) + 0.85 * incoming_rank, abs=1e-9
        )


def test_shortest_paths_match_floyd_warshall(spark, chance):
    pairs = chance.sample(list(itertools.product(range(9), repeat=2)), 22)
    edges = [(a, b, chance.choice([1, 1, 2, 3, 20])) for a, b in pairs] + [(20, 21, 4)]
    shortest = {(a, b): (cost, 1) for a, b, cost in edges if a != b}
    for via, a, b in itertools.product(range(9), repeat=3):
        if a != b and (a, via) in shortest and (via, b) in shortest:
            candidate = tuple(
                map(sum, zip(shortest[a, via], shortest[via, b], strict=True))
            )
            shortest[a, b] = min(candidate, shortest.get((a, b), candidate))
    edges_df = create_metadata_df(
        spark, edges, "source bigint, target bigint, cost bigint"
    )
    assert collect_sorted_rows(shortest_paths(edges_df)) == sorted(
        (*pair, *shortest[pair]) for pair in shortest
    )
    assert shortest_paths(edges_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("positions", "expected"),
    [
        ([], []),
        ([5.0, 5.0], [1, 1]),
        ([9.0, 1.0, 9.0, 1.0], [1, 2, 1, 2]),
        ([0.0] * 30 + [1e-6, 50.0], [1] * 30 + [2, 3]),
        ([20.0, 0.0, 10.0, 0.1, 20.1, 10.1], [1, 2, 3, 2, 1, 3]),
    ],
)
def test_clusters_are_non_empty_and_numbered_by_lowest_key(spark, positions, expected):
    points = [(key, [position, 1.0]) for key, position in enumerate(positions)]
    df = create_metadata_df(spark, points, "key int, vector array<double>")
    result_df = k_means(df, "key", "vector", clusters=3).select("key", "cluster_id")
    assert collect_sorted_rows(result_df) == list(enumerate(expected))


def test_sampling_treats_duplicates_independently_and_ignores_file_splits(
    spark, tmp_path
):
    df = spark.range(0, 40_000, numPartitions=2).selectExpr(
        "id", "2023 AS year", "1 AS month"
    )
    df.write.option("parquet.block.size", 8192).parquet(str(tmp_path / "rows"))

    def read_sample(*columns, seed=0):
        return sample_rows(
            spark.read.parquet(str(tmp_path / "rows")).select(*columns), 0.1, seed
        )

    assert read_sample("year", "month").count() == pytest.approx(4000, abs=400)
    sampled_rows = collect_sorted_rows(read_sample("*"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        assert collect_sorted_rows(read_sample("*")) == sampled_rows
    assert collect_sorted_rows(read_sample("*", seed=1)) != sampled_rows


def test_sampling_is_deterministic_across_table_rebuilds(spark, tmp_path):
    def rebuild_and_sample(num_files):
        timestamp_expr = f"timestamp_seconds({num_files}) AS dat_import"
        df = spark.range(3_000).selectExpr(
            "id % 2000 AS id", "2023 AS year", "1 AS month", timestamp_expr
        )
        df.repartition(num_files).write.parquet(path := str(tmp_path / str(num_files)))
        return collect_sorted_rows(
            sample_rows(spark.read.parquet(path), 0.1).select("id")
        )

    assert rebuild_and_sample(num_files=2) == rebuild_and_sample(num_files=3) != []


def test_sketches_stay_small_and_accurate_when_input_exceeds_capacity(spark):
    value_expr = "if(id % 3 = 0, 7, if(id % 250 = 1, 8, id))"
    columns = ("2023 AS year", "int(id % 7 + 1) AS month", f"{value_expr} AS x")
    df = spark.range(600_000).selectExpr(*columns)
    sorted_values = np.sort(df.select("x").toArrow()["x"])
    counts = Counter(sorted_values.tolist())
    quantile_sketches = materialize(sketches.build_quantile_sketches(df, "x"))
    distinct_sketches = materialize(sketches.build_distinct_sketches(df, "x"))
    frequent_sketches = materialize(sketches.build_frequent_item_sketches(df, col("x")))
    for sketch_df in (
        quantile_sketches,
        distinct_sketches,
        frequent_sketches.select("sketch.sketch"),
    ):
        assert sketch_df.agg(F.max(length("sketch"))).first()[0] < 100_000

    median = (
        sketches.estimate_quantiles(quantile_sketches, {"x": 0.5})
        .filter("grain = 'all'")
        .first()
        .x
    )
    assert np.searchsorted(sorted_values, median) / len(sorted_values) == pytest.approx(
        0.5, abs=0.01
    )
    overall = (
        sketches.estimate_distinct(distinct_sketches).filter("grain = 'all'").first()
    )
    assert overall.distinct_count == pytest.approx(len(counts), rel=0.05)
    heavy_hitters_df = sketches.estimate_frequent_items(
        frequent_sketches, 0.0015
    ).select("item", "estimate")
    assert dict(heavy_hitters_df.collect()) == pytest.approx(
        {7: counts[7], 8: counts[8]}, abs=300
    )


def test_refresh_overwrites_sketch_for_reloaded_period_only(spark, namespace):
    def make_df(*rows):
        return create_metadata_df(spark, rows, "year int, month int, x string")

    sketch_table = DerivedTable(
        PeriodTable(namespace, "sketches"),
        lambda df: sketches.build_frequent_item_sketches(df, col("x")),
    )
    sketch_table.rebuild(make_df((2023, 1, "kept"), (2023, 2, "old")))
    reloaded_df = make_df((2023, 1, "not listed"), (2023, 2, "new"), (2023, 2, "kept"))
    result_df = sketches.estimate_frequent_items(
        sketch_table.refresh(reloaded_df, [Period(2023, 2)]), 0.1
    )
    assert collect_sorted_rows(result_df) == [(2023, "kept", 2, 3), (2023, "new", 1, 3)]
