import math
from datetime import timedelta, timezone

import pytest

from tests.support import (
    T1,
    parse_timestamp,
    make_bronze_df,
    make_trip,
    collect_sorted_rows,
)
from tierwell import TAXI
from tierwell.datasets.taxi import DROPOFF, PICKUP
from tierwell.errors import (
    InvalidValueError,
    UnexpectedColumnError,
    MissingColumnError,
    naming_data_faults,
)
from tierwell.operators.conform import conform, conform_text, resolve_load_timestamp
from tierwell.session import create_metadata_df, settings


def test_declared_columns_come_first_and_others_pass_through(spark):
    df = create_metadata_df(spark, [(" Y", 2, 1)], "`Odd.Name` string, B int, a bigint")
    conformed_df = conform(df, {"a": "double", "b": "bigint"})
    assert conformed_df.dtypes == [
        ("a", "double"),
        ("b", "bigint"),
        ("odd.name", "string"),
    ]
    assert collect_sorted_rows(conformed_df) == [(1.0, 2, " Y")]
    reconformed_df = conform(conformed_df, {"a": "double", "b": "bigint"})
    assert (reconformed_df.dtypes, collect_sorted_rows(reconformed_df)) == (
        conformed_df.dtypes,
        collect_sorted_rows(conformed_df),
    )


def test_error_identifies_missing_or_ambiguous_column(spark):
    df = create_metadata_df(spark, [], "a int, b int")
    with pytest.raises(
        MissingColumnError, match="column c is missing from one.parquet"
    ):
        conform(df, {"a": "int", "c": "int"}, "one.parquet")
    with pytest.raises(UnexpectedColumnError, match="column a occurs more than once"):
        conform(df.toDF("a", "A"), {"a": "int"})


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("value", "source", "target"),
    [
        ("abc", "string", "double"),
        (2**31, "bigint", "int"),
        (math.nan, "double", "int"),
        (1e30, "double", "bigint"),
        (5, "bigint", "timestamp_ntz"),
    ],
)
def test_invalid_cast_raises_regardless_of_ansi_mode(
    spark, ansi, value, source, target
):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = create_metadata_df(spark, [(value,)], f"size {source}")
        with pytest.raises(InvalidValueError, match="size"), naming_data_faults():
            conform(df, {"size": target}).collect()


def test_timestamp_converts_to_timestamp_ntz_in_utc(spark):
    df = conform(
        create_metadata_df(spark, [(T1,)], "time timestamp"), {"time": "timestamp_ntz"}
    )
    assert df.selectExpr("CAST(time AS STRING)").first() == ("2025-04-01 06:00:00",)


def test_load_timestamp_is_truncated_to_seconds_in_utc():
    non_utc_time = T1.astimezone(timezone(timedelta(hours=-3))) + timedelta(
        milliseconds=750
    )
    assert (
        resolve_load_timestamp(non_utc_time)
        == resolve_load_timestamp(parse_timestamp("2025-04-01 06:00:00.999"))
        == T1
    )


# The malformed values are synthetic.
@pytest.mark.parametrize(
    ("target", "readable", "unreadable"),
    [
        (
            "int",
            {" 7 ": "7", "+7": "7", "-007": "-7"},
            ["2.0", "2147483648", "\t7", "7\n", "７"],
        ),
        (
            "double",
            {"1.5": "1.5", "2E+1": "20.0"},
            ["NaN", "1,50", ".5", "5.", "1e999", "1d"],
        ),
        (
            "timestamp_ntz",
            {"0001-01-01 00:00:00": "0001-01-01 00:00:00"},
            [
                "0000-01-01 00:00:00",
                "2023-02-29 00:00:00",
                "2024-07-01",
                "2024-07-01 24:00:00",
            ],
        ),
    ],
)
def test_conform_text_parses_only_well_formed_values(
    spark, target, readable, unreadable
):
    texts = [*readable, "", "  ", None, *unreadable]
    df = create_metadata_df(spark, [(text,) for text in texts], "Value string")
    parsed_df = conform_text(df, {"value": target}).selectExpr(
        "CAST(value AS STRING)", "bad_columns"
    )
    assert parsed_df.collect() == [
        *((value, "") for value in readable.values()),
        *[(None, "")] * 3,
        *[(None, "value")] * len(unreadable),
    ]


@pytest.mark.parametrize(
    ("change", "reasons"),
    [
        ({"passenger_count": None}, "no_passengers"),
        ({"passenger_count": 0.9}, "no_passengers"),
        ({"passenger_count": -1}, "no_passengers"),
        ({PICKUP: None}, "null_pickup"),
        ({DROPOFF: None, "total_amount": None}, "null_amount,null_dropoff"),
        ({"passenger_count": 1.9}, None),
        ({"total_amount": -12.5}, None),
        ({"total_amount": math.nan}, None),
        ({"vendorid": None}, None),
        ({DROPOFF: parse_timestamp("2001-01-01")}, None),
        ({PICKUP: parse_timestamp("2023-04-30")}, None),
    ],
)
def test_each_row_is_either_valid_or_rejected_with_reasons(spark, change, reasons):
    bronze_df = make_bronze_df(spark, {"2023-05": [make_trip(**change)] * 2})
    valid_rows = collect_sorted_rows(
        TAXI.silver.curate(bronze_df).select("passenger_count", "year", "month")
    )
    rejected_rows = collect_sorted_rows(
        TAXI.silver.rejected(bronze_df).select("reasons")
    )
    assert (valid_rows, rejected_rows) == (
        ([], [(reasons,)] * 2) if reasons else ([(1, 2023, 5)] * 2, [])
    )
