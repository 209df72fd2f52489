import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import parse_timestamp
from tierwell.functions import clock
from tierwell.functions.money import to_cents
from tierwell.session import create_metadata_df, settings


def test_am_pm_and_daypart_change_at_hour_boundaries(spark):
    expected = {
        "00:00:00": ("AM", "Madrugada"),
        "05:59:59": ("AM", "Madrugada"),
        "06:00:00": ("AM", "Manhã"),
        "11:59:59": ("AM", "Manhã"),
        "12:00:00": ("PM", "Tarde"),
        "17:59:59": ("PM", "Tarde"),
        "18:00:00": ("PM", "Noite"),
        "23:59:59": ("PM", "Noite"),
        None: (None, None),
    }
    times = [(time and parse_timestamp(f"2023-05-01 {time}"),) for time in expected]
    hour = F.hour("time")
    labels_df = create_metadata_df(spark, times, "time timestamp_ntz").select(
        clock.am_pm(hour), clock.daypart(hour)
    )
    assert labels_df.collect() == list(expected.values())


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_ntz_arithmetic_ignores_session_time_zone(spark, zone):
    start, end = col("start"), col("end")
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        dst_gap_df = create_metadata_df(
            spark,
            [
                (
                    parse_timestamp("2023-03-12 02:30"),
                    parse_timestamp("2023-03-12 03:10:00.75"),
                )
            ],
            "start timestamp_ntz, end timestamp_ntz",
        )
        actual = dst_gap_df.select(
            clock.hour_start(start).cast("string"),
            clock.whole_seconds_between(start, end),
            clock.seconds_between(end, start),
            clock.iso_weekday(start),
            clock.to_utc_ntz(lit(parse_timestamp("2023-03-12 04:30+02:00"))) == start,
        ).first()
    assert actual == ("2023-03-12 02:00:00", 2400, -2400.75, 7, True)


def test_to_cents_rounds_half_away_from_zero(spark):
    values = [
        0.125,
        -0.125,
        0.124,
        19.99,
        1.005,
        -0.0,
        4.6e16,
        math.nan,
        -math.inf,
        None,
    ]
    df = create_metadata_df(spark, [(value,) for value in values], "amount double")
    actual = [row[0] for row in df.select(to_cents(df.amount)).collect()]
    assert actual == [13, -13, 12, 1999, 100, 0, 46 * 10**17, None, None, None]


def test_to_cents_matches_spark_round(spark):
    amount = (col("id") - 50_000) / 1000
    assert (
        spark.range(100_000).filter(to_cents(amount) != F.round(amount * 100)).isEmpty()
    )
