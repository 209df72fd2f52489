"""Models for trip price, duration and tip probability.

Each model has one function to select eligible trips, one to train and save the model, and one
to score trips with the saved model. Price and duration targets are log-transformed, so feature
effects are multiplicative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp

from tierwell.datasets.taxi import DROPOFF, PICKUP
from tierwell.models.additive import AdditiveModel, score
from tierwell.periods import Period

CARD_PAYMENT = 1
FLAT_FARE_RATE = 2

_HOUR = f"hour({PICKUP})"
_HOUR_BY_DAY_TYPE = f"{_HOUR} + if(weekday({PICKUP}) >= 5, 24, 0)"
_MILES = "if(trip_distance > 0, trip_distance, NULL)"
_SECONDS = f"CAST({DROPOFF} - {PICKUP} AS BIGINT)"
_SPEED = f"if({_SECONDS} > 0, {_MILES} * 3600 / {_SECONDS}, NULL)"
_ZONE_PAIR = (
    "array(least(pulocationid, dolocationid), greatest(pulocationid, dolocationid))"
)


def _log_bucket(expr: str, buckets_per_doubling: int) -> str:
    """Build a SQL expression that buckets ``expr`` on a log2 scale."""
    return f"floor(log2(1 + {expr}) * {buckets_per_doubling})"


def charged(trips: DataFrame) -> DataFrame:
    return trips.filter(col("total_amount") > 0)


def train_price(trips: DataFrame, latest_period: Period, path: object) -> None:
    """Train the price model with one effect per month. Later trips use ``latest_period``'s."""
    terms = (
        f"if(ratecodeid = {FLAT_FARE_RATE}, -1, {_log_bucket(_MILES, 8)})",
        f"least(year({PICKUP}) * 12 + month({PICKUP}) - 1, {latest_period.index})",
        "ratecodeid",
        "pulocationid",
        "dolocationid",
        "vendorid",
        _HOUR_BY_DAY_TYPE,
    )
    AdditiveModel(terms, "ln(total_amount)").train(trips, path)


def predict_price(trips: DataFrame, path: object) -> DataFrame:
    output_col = "predicted_amount"
    return score(trips, path, output_col).withColumn(output_col, exp(output_col))


def train_duration(trips: DataFrame, path: object) -> None:
    """Train the duration model on ``timed_routes``. Both directions of a route share one effect."""
    within_zone = "pulocationid = dolocationid"
    terms = (_ZONE_PAIR, "pulocationid", "dolocationid", within_zone, _HOUR_BY_DAY_TYPE)
    AdditiveModel(terms, "ln(duration_seconds)", hash_bits=18, prior_rows=0.3).train(
        trips, path
    )


def predict_duration(trips: DataFrame, path: object) -> DataFrame:
    output_col = "predicted_seconds"
    return score(trips, path, output_col).withColumn(output_col, exp(output_col))


def card_paid(trips: DataFrame) -> DataFrame:
    """Select trips charged to a card and add a ``tipped`` label. Only card tips are recorded."""
    card_trips = charged(trips).filter(col("payment_type") == CARD_PAYMENT)
    tip = col("tip_amount")
    return card_trips.filter(tip.isNotNull()).withColumn("tipped", tip > 0)


def train_tipping(trips: DataFrame, path: object) -> None:
    """Train the tip classifier. Amounts are excluded because the total would leak the target."""
    terms = (
        "pulocationid",
        "dolocationid",
        "vendorid",
        "passenger_count",
        _HOUR,
        _log_bucket(_MILES, 2),
        _log_bucket(_SPEED, 3),
    )
    AdditiveModel(terms, "tipped", binary=True, prior_rows=5.0).train(trips, path)


def predict_tipping(trips: DataFrame, path: object) -> DataFrame:
    return score(trips, path, "tip_probability")
