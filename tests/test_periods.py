import pytest
from pyspark.sql.functions import isnotnull

from tests.awkward_data import INVALID_FILE_NAMES
from tests.support import parse_timestamp, collect_sorted_rows
from tierwell import TAXI, FileNaming, Period
from tierwell.errors import InvalidArgumentError
from tierwell.periods import (
    in_periods,
    parse_periods,
    lookup_by_period,
    period_columns,
    period_index,
)
from tierwell.session import create_metadata_df


def test_parse_periods_sorts_and_deduplicates():
    assert parse_periods(["2023-05", Period(2022, 12), "2023-05"]) == [
        Period(2022, 12),
        Period(2023, 5),
    ]


@pytest.mark.parametrize(
    "periods",
    [
        None,
        [],
        "2023-01",
        ["2023-13"],
        ["2023-1"],
        ["2023-01\n"],
        ["２０２３-01"],
        [202301],
        [None],
    ],
)
def test_parse_periods_rejects_invalid_input(periods):
    with pytest.raises(InvalidArgumentError):
        parse_periods(periods)


def test_period_index_is_consecutive_across_year_boundary():
    assert Period.from_index(Period(2022, 12).index + 1) == Period(2023, 1)


def test_python_and_spark_parse_monthly_file_names_consistently(spark):
    valid_name = "yellow_tripdata_2023-05.parquet"
    names_df = create_metadata_df(
        spark, [(name,) for name in [valid_name, *INVALID_FILE_NAMES]], "name string"
    )
    matched_df = names_df.filter(TAXI.naming.matches(names_df.name))
    assert collect_sorted_rows(
        matched_df.withColumns(TAXI.naming.period_columns(names_df.name))
    ) == [(valid_name, "2023", "05")]
    assert TAXI.naming.period_of(valid_name) == Period(2023, 5)
    assert not any(map(TAXI.naming.period_of, INVALID_FILE_NAMES))


def test_file_naming_rejects_path_or_glob_in_prefix():
    for prefix in ("../up", "any*"):
        with pytest.raises(InvalidArgumentError):
            FileNaming(prefix)


def test_timestamp_maps_to_monthly_file_name(spark):
    timestamps_df = create_metadata_df(
        spark,
        [(parse_timestamp("1995-12-31 23:59:59"),), (None,)],
        "time timestamp_ntz",
    )
    names_df = timestamps_df.select(FileNaming("x_").name_for_time(timestamps_df.time))
    assert collect_sorted_rows(names_df) == [("x_1995-12.parquet",), (None,)]


def test_year_and_month_match_as_a_pair(spark):
    pairs = [(year, month) for year in ("2022", "2023") for month in ("01", "05")]
    df = create_metadata_df(spark, pairs, "year string, month string")
    values_by_period = {Period(2022, 5): 7, Period(2023, 1): 8}
    result_df = df.filter(in_periods(values_by_period)).withColumn(
        "number", lookup_by_period(values_by_period)
    )
    assert collect_sorted_rows(result_df) == [("2022", "05", 7), ("2023", "01", 8)]
    assert df.filter(in_periods([]) | isnotnull(lookup_by_period({}))).isEmpty()
    assert (
        collect_sorted_rows(df.select(*period_columns(period_index(), padded=True)))
        == pairs
    )
