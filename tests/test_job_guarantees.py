"""Test jobs that have no SQL equivalent against brute-force results or holdout data."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, run_sql
from tierwell.datasets.taxi import PICKUP, ROUTE
from tierwell.jobs import estimates, predictions, reports
from tierwell.jobs.definitions import build_sql_statement

PERIOD_COLUMNS = ["year", "month"]
HAS_ROUTE = "pulocationid IS NOT NULL AND dolocationid IS NOT NULL"


def silver(data_dir, condition="true") -> pd.DataFrame:
    return run_sql(
        build_sql_statement(f"FROM silver WHERE {condition}"), data_dir
    ).to_pandas()


def filter_to_grain(trips, row):
    if row.grain != "all":
        trips = trips[trips.year == row.year]
    return trips[trips.month == row.month] if row.grain == "month" else trips


def count_rollup_groups(trips) -> int:
    return trips.groupby(PERIOD_COLUMNS).ngroups + trips.year.nunique() + 1


def test_approx_percentiles_have_rank_error_within_one_percent(spark, data_dir):
    trips = silver(data_dir)
    result = estimates.approx_amount_percentiles(spark, str(data_dir)).collect()
    assert len(result) == count_rollup_groups(trips)
    for row in result:
        amounts = np.sort(filter_to_grain(trips, row).total_amount)
        assert row.trip_count == len(amounts)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lower_rank, upper_rank = (
                np.searchsorted(amounts, estimate, side) for side in ("left", "right")
            )
            assert lower_rank <= (quantile + 0.01) * len(amounts) + 1
            assert upper_rank >= (quantile - 0.01) * len(amounts) - 1


def test_approx_distinct_routes_are_within_five_percent(spark, data_dir):
    trips = silver(data_dir, HAS_ROUTE)
    result = estimates.approx_distinct_routes(spark, str(data_dir)).collect()
    assert len(result) == count_rollup_groups(trips)
    for row in result:
        group = filter_to_grain(trips, row)
        assert row.trip_count == len(group)
        assert row.routes == pytest.approx(
            group.groupby(list(ROUTE)).ngroups, rel=0.05, abs=2
        )


def test_frequent_routes_include_heavy_hitters_and_exclude_rare_routes(spark, data_dir):
    result = estimates.approx_frequent_routes(spark, str(data_dir)).toPandas()
    for year, trips in silver(data_dir, HAS_ROUTE).groupby("year"):
        counts = trips.groupby(list(ROUTE)).size()
        tolerance = 0.001 * len(trips)
        reported = result[result.year == year].set_index(list(ROUTE))
        assert set(counts.index[counts >= 2 * tolerance]) <= set(reported.index)
        assert (counts[reported.index] >= tolerance).all()
        assert (
            (counts[reported.index] - reported.estimated_trips).abs() <= tolerance
        ).all()
        assert (reported.year_trips == len(trips)).all()


def test_ten_percent_sample_size_and_means_are_within_tolerance(spark, data_dir):
    amounts_by_period = silver(data_dir).groupby(PERIOD_COLUMNS).total_amount
    result = estimates.sampled_monthly_mean_amount(spark, str(data_dir)).collect()
    assert len(result) == amounts_by_period.ngroups
    for row in result:
        amounts = amounts_by_period.get_group((row.year, row.month)).to_numpy()
        assert row.trip_count == len(amounts)
        assert (
            abs(row.sample_rows - len(amounts) / 10) <= 2 * math.sqrt(len(amounts)) + 1
        )
        if not row.sample_rows:
            assert row.estimated_mean is None
        elif np.isfinite(amounts).all():
            error = abs(row.estimated_mean - amounts.mean())
            assert error <= 6 * amounts.std() / math.sqrt(row.sample_rows)


def test_flow_rank_solves_the_page_rank_equations(spark, data_dir):
    trips = silver(data_dir, HAS_ROUTE)
    zones, edges = np.unique(trips[list(ROUTE)], return_inverse=True)
    flows = np.zeros((len(zones), len(zones)))
    np.add.at(flows, (edges[:, 0], edges[:, 1]), 1)
    flows[flows.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * (flows / flows.sum(axis=1, keepdims=True)).T
    expected = np.linalg.solve(
        np.eye(len(zones)) - damped_transitions, np.full(len(zones), 0.15 / len(zones))
    )
    result = dict(reports.zone_flow_rank(spark, str(data_dir)).collect())
    assert result == pytest.approx(
        dict(zip(zones.tolist(), expected, strict=True)), rel=1e-8
    )


def test_clusters_converge_with_low_inertia(spark, data_dir):
    trips = silver(data_dir, "pulocationid IS NOT NULL")
    counts = pd.crosstab(trips.pulocationid, trips.num_horas)
    counts = counts[counts.sum(axis=1) >= 50]
    result = (
        reports.zone_profile_clusters(spark, str(data_dir))
        .orderBy("pulocationid")
        .toPandas()
    )
    assert result.pulocationid.tolist() == counts.index.tolist()
    assert result.trip_count.tolist() == counts.sum(axis=1).tolist()
    assert result.cluster_id.unique().tolist() == [1, 2, 3, 4]

    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    labels = result.cluster_id.to_numpy() - 1
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-6).all()
    assert (assigned_distances**2).sum() <= 0.5 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


MODELS = {
    "price": (
        predictions.total_amount_model,
        "trip_distance, total_amount",
        "total_amount > 0",
    ),
    "duration": (
        predictions.trip_duration_model,
        "floor(duration)::BIGINT AS duration_seconds",
        f"duration >= 1 AND {HAS_ROUTE}",
    ),
    "tipping": (
        predictions.tip_propensity_model,
        "tip_amount > 0 AS tipped",
        "payment_type = 1 AND total_amount > 0 AND tip_amount IS NOT NULL",
    ),
}


def score_holdout(spark, data_dir, model) -> tuple[pd.Series, pd.Series, pd.Series]:
    """Return the training labels, the holdout month's labels and the holdout predictions."""
    job, columns, condition = MODELS[model]
    result = job(spark, str(data_dir)).toArrow()
    query = f"SELECT {PICKUP}, pulocationid, dolocationid, {columns} FROM silver WHERE {condition}"
    holdout = run_sql(build_sql_statement(f"{query} AND period = '2023-05'"), data_dir)
    assert_same_rows(result.select(result.column_names[:-1]), holdout)
    train = run_sql(build_sql_statement(f"{query} AND period < '2023-05'"), data_dir)
    return train[-1].to_pandas(), result[-2].to_pandas(), result[-1].to_pandas()


@pytest.mark.parametrize("model", MODELS)
def test_models_score_every_trip_in_edge_case_data(spark, awkward_dir, model):
    _, _, predicted = score_holdout(spark, awkward_dir, model)
    assert len(predicted) > 0
    assert (np.isfinite(predicted) & (predicted > 0)).all()


@pytest.mark.parametrize(("model", "ratio"), [("price", 0.6), ("duration", 0.75)])
def test_regressions_beat_training_median_baseline(spark, data_root, model, ratio):
    train_labels, actual, predicted = score_holdout(spark, data_root / "sf0.01", model)
    assert (predicted - actual).abs().median() <= ratio * (
        train_labels.median() - actual
    ).abs().median()


def test_tipping_model_meets_minimum_auc(spark, data_root):
    _, tipped, probability = score_holdout(spark, data_root / "sf0.01", "tipping")
    assert probability.between(0, 1).all()
    auc = (probability.rank()[tipped].mean() - (tipped.sum() + 1) / 2) / (~tipped).sum()
    assert auc >= 0.68


def query_borough_hours(data_dir) -> pd.DataFrame:
    query = f"""
        SELECT borough, date_trunc('hour', {PICKUP}) AS hour_start, period, count(*) AS trips
        FROM silver JOIN taxi_zones ON location_id = pulocationid
        WHERE in_period AND borough IS NOT NULL GROUP BY ALL"""
    return run_sql(build_sql_statement(query), data_dir).to_pandas()


def test_forecast_covers_every_borough_and_hour(spark, data_dir):
    hourly_counts = query_borough_hours(data_dir)
    result = (
        predictions.hourly_demand_forecast(spark, str(data_dir)).toArrow().to_pandas()
    )
    boroughs = sorted(set(hourly_counts[hourly_counts.period < "2023-05"].borough))
    may_hours = pd.date_range("2023-05-01", periods=744, freq="h")
    grid = pd.MultiIndex.from_product([boroughs, may_hours])
    expected = hourly_counts.set_index(["borough", "hour_start"]).trips.reindex(
        grid, fill_value=0
    )
    assert len(result) == len(grid)
    assert (
        result.set_index(["borough", "hour_start"]).actual_trips.to_dict()
        == expected.to_dict()
    )
    assert (np.isfinite(result.forecast_trips) & (result.forecast_trips >= 0)).all()


def test_forecast_beats_borough_hourly_mean_baseline(spark, data_root):
    history = query_borough_hours(data_root / "sf0.1").query("period < '2023-05'")
    training_hours = sum(
        24 * pd.Period(period).days_in_month for period in set(history.period)
    )
    baseline = history.groupby("borough").trips.sum() / training_hours
    forecast_df = predictions.hourly_demand_forecast(spark, str(data_root / "sf0.1"))
    result = forecast_df.toArrow().to_pandas()
    error = np.linalg.norm(result.forecast_trips - result.actual_trips)
    assert error <= 0.7 * np.linalg.norm(
        result.borough.map(baseline) - result.actual_trips
    )
