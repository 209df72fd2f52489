"""Models trained on earlier months and evaluated on the latest month of the initial delivery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierwell.analytics.trips import timed_routes
from tierwell.datasets.taxi import PICKUP, ROUTE
from tierwell.jobs.inputs import read_trips, read_zones
from tierwell.models import trips as models
from tierwell.models.forecast import forecast_borough_hours
from tierwell.periods import Period, period_index
from tierwell.tables.scratch import new_scratch_path

HOLDOUT_PERIOD = Period(2023, 5)


def _split_train_holdout(
    spark: SparkSession, data_dir: str, choose: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    train_df = read_trips(spark, data_dir).filter(period_index() < HOLDOUT_PERIOD.index)
    return choose(train_df), choose(
        read_trips(spark, data_dir, periods=[HOLDOUT_PERIOD])
    )


def total_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual total amount for each charged holdout trip."""
    train_df, holdout_df = _split_train_holdout(spark, data_dir, models.charged)
    model_path = new_scratch_path(spark)
    models.train_price(
        train_df, Period.from_index(HOLDOUT_PERIOD.index - 1), model_path
    )
    predictions_df = models.predict_price(holdout_df, model_path)
    return predictions_df.select(
        PICKUP, *ROUTE, "trip_distance", "total_amount", "predicted_amount"
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration predicted at pickup and the actual duration for each holdout trip."""
    train_df, holdout_df = _split_train_holdout(spark, data_dir, timed_routes)
    model_path = new_scratch_path(spark)
    models.train_duration(train_df, model_path)
    predictions_df = models.predict_duration(holdout_df, model_path)
    return predictions_df.select(
        PICKUP, *ROUTE, "duration_seconds", "predicted_seconds"
    )


def tip_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted tip probability and actual outcome for each card-paid holdout trip."""
    train_df, holdout_df = _split_train_holdout(spark, data_dir, models.card_paid)
    model_path = new_scratch_path(spark)
    models.train_tipping(train_df, model_path)
    return models.predict_tipping(holdout_df, model_path).select(
        PICKUP, *ROUTE, "tipped", "tip_probability"
    )


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual trip counts per borough and hour of the holdout month."""
    trips_df = read_trips(spark, data_dir)
    zones_df = read_zones(spark, data_dir)
    return forecast_borough_hours(trips_df, zones_df, HOLDOUT_PERIOD)
