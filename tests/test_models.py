import math
from datetime import timedelta

import pytest

from tests.support import parse_timestamp, make_trip, make_trips_df
from tierwell import Period
from tierwell.analytics.trips import timed_routes
from tierwell.errors import InvalidArgumentError, ConvergenceError
from tierwell.models import trips as models
from tierwell.models.additive import AdditiveModel
from tierwell.models.forecast import expected_level, forecast_borough_hours
from tierwell.session import create_metadata_df

APRIL, MAY = Period(2023, 4), Period(2023, 5)


def collect_predictions(spark, predict, model_path, rows):
    return [
        row[-1]
        for row in predict(
            make_trips_df(spark, {"2023-05": rows}), model_path
        ).collect()
    ]


def test_price_model_uses_distance_and_latest_rate_without_target_leakage(
    spark, tmp_path
):
    train_trips = {
        period: [
            make_trip(
                f"{period}-10 08:00", trip_distance=miles, total_amount=rate * miles
            )
            for miles in [1.0, 10.0] * 200
        ]
        for period, rate in (("2023-03", 4), ("2023-04", 5))
    }
    models.train_price(make_trips_df(spark, train_trips), APRIL, tmp_path / "model")
    test_trips = [make_trip(trip_distance=1.0), make_trip(trip_distance=10.0)]
    test_trips.append(make_trip(trip_distance=10.0, total_amount=900.0))
    short, long, overbilled = collect_predictions(
        spark, models.predict_price, tmp_path / "model", test_trips
    )
    assert (short, long) == pytest.approx((5, 50), rel=0.05)
    assert overbilled == long


def test_duration_model_uses_both_route_endpoints_and_ignores_post_trip_fields(
    spark, tmp_path
):
    train_trips = [
        make_trip(minutes=5),
        make_trip(minutes=40, pulocationid=3, dolocationid=4),
    ] * 50
    train_trips += [
        make_trip(minutes=20, dolocationid=4),
        make_trip(minutes=20, pulocationid=3),
    ] * 50
    models.train_duration(
        timed_routes(make_trips_df(spark, {"2023-04": train_trips})), tmp_path / "model"
    )
    test_trips = [make_trip(minutes=1), make_trip(minutes=99, trip_distance=50.0)]
    test_trips.append(make_trip(pulocationid=-8, dolocationid=9))
    known_route, same_route, unseen_route = collect_predictions(
        spark, models.predict_duration, tmp_path / "model", test_trips
    )
    assert known_route == same_route == pytest.approx(300, rel=0.05)
    assert 300 < unseen_route < 2400


def test_tip_probabilities_match_vendor_tip_rates_and_ignore_amounts(spark, tmp_path):
    train_trips = [
        make_trip(vendorid=vendor, tip_amount=float(i % 10 < tipped_per_ten))
        for vendor, tipped_per_ten in ((1, 9), (None, 2))
        for i in range(2000)
    ]
    train_df = models.card_paid(make_trips_df(spark, {"2023-04": train_trips}))
    models.train_tipping(train_df, tmp_path / "model")
    test_trips = [
        make_trip(),
        make_trip(tip_amount=50.0, total_amount=60.0),
        make_trip(vendorid=None),
    ]
    baseline, large_tip, null_vendor = collect_predictions(
        spark, models.predict_tipping, tmp_path / "model", test_trips
    )
    assert baseline == large_tip
    assert (baseline, null_vendor) == pytest.approx((0.9, 0.2), abs=0.02)


@pytest.mark.parametrize("tip", [0.0, 1.0])
def test_tipping_model_handles_single_class_training_data(spark, tmp_path, tip):
    train_df = models.card_paid(
        make_trips_df(spark, {"2023-04": [make_trip(tip_amount=tip)]})
    )
    models.train_tipping(train_df, tmp_path / "model")
    test_trips = [make_trip(trip_distance=math.nan)]
    assert collect_predictions(
        spark, models.predict_tipping, tmp_path / "model", test_trips
    ) == [tip]


def test_training_rejects_empty_input(spark, tmp_path):
    with pytest.raises(InvalidArgumentError, match="no rows"):
        models.train_price(make_trips_df(spark, {}), APRIL, tmp_path / "model")


def test_price_model_fits_large_fares_and_distances_despite_outliers(spark, tmp_path):
    fares = {2.0: 10.0, 300.0: 1500.0, 600.0: 3000.0}
    valid_trips = [
        make_trip(trip_distance=miles, total_amount=fare)
        for miles, fare in fares.items()
    ]
    outliers = [make_trip(total_amount=fare) for fare in (1e12, math.inf, math.nan)]
    models.train_price(
        make_trips_df(spark, {"2023-04": valid_trips * 300 + outliers}),
        APRIL,
        tmp_path / "model",
    )
    predicted = collect_predictions(
        spark, models.predict_price, tmp_path / "model", valid_trips
    )
    assert predicted == pytest.approx(list(fares.values()), rel=0.05)


def test_duration_model_fits_very_short_and_very_long_routes(spark, tmp_path):
    trips = [
        make_trip(minutes=0.2),
        make_trip(minutes=300, pulocationid=3, dolocationid=4),
    ]
    train_df = timed_routes(make_trips_df(spark, {"2023-04": trips * 50}))
    models.train_duration(train_df, tmp_path / "model")
    predicted = collect_predictions(
        spark, models.predict_duration, tmp_path / "model", trips
    )
    assert predicted == pytest.approx([12, 5 * 3600], rel=0.05)


def test_unconverged_fit_raises_without_saving_model(spark, tmp_path):
    model = AdditiveModel(["id % 7", "id % 11"], "id % 7 + id % 11", iteration_limit=1)
    with pytest.raises(ConvergenceError):
        model.train(spark.range(100), tmp_path / "model")
    assert not (tmp_path / "model").exists()


@pytest.mark.parametrize("step", [0.5, 0.9, 1.24, 1.26, 1.3, 1.5])
def test_expected_level_applies_full_prior_year_seasonal_change(step):
    daily_levels = {Period(2022, month): 10 for month in (2, 3, 4)} | {
        Period(2022, 5): 10 * step
    }
    daily_levels |= {Period(2023, month): 20 for month in (2, 3, 4)}
    mean_daily_level = sum(daily_levels.values()) / len(daily_levels)
    assert expected_level(daily_levels, MAY) * mean_daily_level == pytest.approx(
        20 * step
    )


def test_forecast_ignores_spike_of_duplicate_trips(spark):
    zones_df = create_metadata_df(
        spark, [(1, "North")], "location_id bigint, borough string"
    )
    trips_by_period = {
        period: [
            make_trip(parse_timestamp(f"{period}-01") + timedelta(hours=hour))
            for hour in range(24 * days)
        ]
        for period, days in (("2023-03", 31), ("2023-04", 30))
    }
    trips_by_period["2023-04"] += [make_trip("2023-04-03 08:15")] * 900
    forecast = forecast_borough_hours(
        make_trips_df(spark, trips_by_period), zones_df, MAY
    ).collect()
    assert [row.forecast_trips for row in forecast] == pytest.approx([1.0] * 744)


def test_forecast_counts_empty_hours_and_excludes_target_month_from_training(spark):
    boroughs = [(1, "North"), (2, "South")]
    zones_df = create_metadata_df(spark, boroughs, "location_id bigint, borough string")
    trips_by_period = {
        "2023-04": [make_trip("2023-04-03 08:15")] * 6,
        "2023-05": [make_trip("2023-05-01 08:00")] * 9 + [make_trip(pulocationid=2)],
    }
    forecast = forecast_borough_hours(
        make_trips_df(spark, trips_by_period), zones_df, MAY
    ).collect()
    assert len(forecast) == 744
    nonzero_hours = sorted(
        (row.hour_start.day, *row[2:]) for row in forecast if row.forecast_trips
    )
    assert nonzero_hours == [
        (1, 9, 1.5),
        (8, 0, 1.5),
        (15, 0, 1.5),
        (22, 0, 1.5),
        (29, 0, 1.5),
    ]
