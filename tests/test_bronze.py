from datetime import timedelta

import pytest

from tests.support import (
    T1,
    T2,
    T3,
    make_trips_with_amounts,
    collect_load_records,
    write_landing_file,
    write_landing_part,
    make_extract,
    local_path,
    get_file_mtimes,
    make_trip,
    collect_sorted_rows,
)
from tierwell import TAXI, Period
from tierwell.errors import (
    InvalidArgumentError,
    InvalidValueError,
    UnexpectedColumnError,
    MissingColumnError,
    MissingFileError,
    UnreadableFileError,
)
from tierwell.periods import parse_periods
from tierwell.plans import bronze
from tierwell.session import create_metadata_df
from tierwell.sources.drift import detect_schema_drift
from tierwell.sources.extract import Extract

TYPES_WITH_FEE = {**TAXI.types, "Fee": "double"}
TYPES_WITH_STRING_AMOUNT = {**TAXI.types, "total_amount": "string"}
TYPES_WITHOUT_AMOUNT = {
    name: dtype for name, dtype in TAXI.types.items() if name != "total_amount"
}
INITIAL_RECORDS = [("2023-01", 1.0, T1), ("2023-02", 2.0, T1)]


@pytest.fixture
def loaded(lake, landing):
    write_landing_file(landing, "2023-01", make_trips_with_amounts(1))
    write_landing_file(landing, "2023-02", make_trips_with_amounts(2))
    bronze.load_full(lake, landing, T1)
    return lake


def test_loads_files_and_folders_with_mixed_column_case_order_and_types(
    spark, lake, landing
):
    write_landing_file(landing, "2023-01", make_trips_with_amounts(1))
    drifted_types = {**TAXI.types, "vendorid": "int", "passenger_count": "bigint"}
    uppercase_types = {
        name.upper(): drifted_types[name] for name in reversed(drifted_types)
    }
    file = write_landing_file(
        landing, "2023-02", make_trips_with_amounts(2, 2), uppercase_types
    )
    file.with_name(f"{file.name}.tmp").write_text("an interrupted upload")
    make_extract(spark, {"2023-03": make_trips_with_amounts(3)}).unpack(landing)
    bronze.load_full(lake, landing, T1 + timedelta(milliseconds=750))
    assert collect_load_records(lake.bronze) == [
        *INITIAL_RECORDS,
        ("2023-02", 2.0, T1),
        ("2023-03", 3.0, T1),
    ]
    assert dict(lake.bronze.read().dtypes).items() >= TAXI.types.items()
    assert len(landing.scan()) == 2


def test_full_load_drops_periods_without_source_file(loaded, resent):
    write_landing_file(resent, "2023-02", make_trips_with_amounts(5))
    bronze.load_full(loaded, resent, T2)
    assert collect_load_records(loaded.bronze) == [("2023-02", 5.0, T2)]


def test_full_load_raises_without_source_files(loaded, resent):
    with pytest.raises(MissingFileError):
        bronze.load_full(loaded, resent, T2)
    assert collect_load_records(loaded.bronze) == INITIAL_RECORDS


def test_reload_overwrites_only_requested_periods_and_is_idempotent(loaded, resent):
    for period in ("2023-01", "2023-02", "2023-03"):
        write_landing_file(resent, period, make_trips_with_amounts(9))
    february_mtimes = get_file_mtimes(loaded.bronze, "year=2023/month=02")
    for periods in (["2023-03", "2023-01", "2023-03"], ["2023-01", "2023-03"]):
        bronze.load_periods(loaded, resent, periods, T2)
        assert collect_load_records(loaded.bronze) == [
            ("2023-01", 9.0, T2),
            INITIAL_RECORDS[1],
            ("2023-03", 9.0, T2),
        ]
    assert get_file_mtimes(loaded.bronze, "year=2023/month=02") == february_mtimes


def test_empty_file_clears_its_period(loaded, resent):
    write_landing_file(resent, "2023-01", [])
    bronze.load_periods(loaded, resent, ["2023-01"], T2)
    assert collect_load_records(loaded.bronze) == INITIAL_RECORDS[1:]


def not_parquet(landing):
    write_landing_file(landing, "2023-02", []).write_text(
        "made up for the test: not a Parquet file"
    )


def with_damaged_pages(landing):
    """Write a Parquet file with an intact footer and deliberately corrupted data pages."""
    file = write_landing_file(landing, "2023-02", make_trips_with_amounts(2))
    original_bytes = file.read_bytes()
    file.write_bytes(original_bytes[:4] + b"\xff" * 200 + original_bytes[204:])


def make_landing_writer(types, row):
    return lambda landing: write_landing_file(landing, "2023-02", [row], types)


@pytest.mark.parametrize("full", [False, True])
@pytest.mark.parametrize(
    ("damage", "error", "named"),
    [
        (not_parquet, UnreadableFileError, "2023-02"),
        (with_damaged_pages, UnreadableFileError, "2023-02"),
        (
            make_landing_writer(TYPES_WITHOUT_AMOUNT, make_trip()),
            MissingColumnError,
            "total_amount .*2023-02",
        ),
        (
            make_landing_writer(TYPES_WITH_FEE, make_trip()),
            UnexpectedColumnError,
            "fee .*2023-02",
        ),
        (
            make_landing_writer(
                TYPES_WITH_STRING_AMOUNT, make_trip(total_amount="abc")
            ),
            InvalidValueError,
            "total_amount .*2023-02",
        ),
    ],
)
def test_invalid_file_is_reported_and_leaves_table_unchanged(
    loaded, resent, full, damage, error, named
):
    mtimes_before = get_file_mtimes(loaded.bronze)
    write_landing_file(resent, "2023-01", make_trips_with_amounts(9))
    damage(resent)
    with pytest.raises(error, match=named):
        if full:
            bronze.load_full(loaded, resent, T2)
        else:
            bronze.load_periods(loaded, resent, ["2023-01", "2023-02"], T2)
    assert (
        collect_load_records(loaded.bronze),
        get_file_mtimes(loaded.bronze, "year=2023"),
    ) == (INITIAL_RECORDS, mtimes_before)


def test_missing_or_invalid_period_does_not_create_table(lake, landing):
    write_landing_file(landing, "2023-01", make_trips_with_amounts(1))
    with pytest.raises(MissingFileError, match="yellow_tripdata_2023-02.parquet"):
        bronze.load_periods(lake, landing, ["2023-01", "2023-02"])
    with pytest.raises(InvalidArgumentError, match="2023-13"):
        bronze.load_periods(lake, landing, ["2023-01", "2023-13"])
    assert not lake.bronze.exists()


def test_append_keeps_duplicates_and_existing_files(loaded, landing):
    mtimes_before = get_file_mtimes(loaded.bronze)
    bronze.append_files(loaded, landing, ["2023-02"], T2)
    assert collect_load_records(loaded.bronze) == [
        *INITIAL_RECORDS,
        ("2023-02", 2.0, T2),
    ]
    assert get_file_mtimes(loaded.bronze).items() > mtimes_before.items()


def test_schema_evolution_adds_optional_column_without_rewriting_files(loaded, resent):
    mtimes_before = get_file_mtimes(loaded.bronze)
    write_landing_file(resent, "2023-03", [make_trip(fee=0.75)], TYPES_WITH_FEE)
    write_landing_file(resent, "2023-04", [make_trip()])
    write_landing_file(
        resent, "2023-05", [make_trip(fee=1)], {**TAXI.types, "FEE": "int"}
    )
    bronze.load_periods(loaded, resent, ["2023-03"], T2, allow_new_columns=True)
    bronze.load_periods(loaded, resent, ["2023-04", "2023-05"], T3)
    fees = dict(collect_sorted_rows(loaded.bronze.read().select("month", "fee")))
    assert fees == {"01": None, "02": None, "03": 0.75, "04": None, "05": 1.0}
    assert get_file_mtimes(loaded.bronze).items() > mtimes_before.items()


def test_failed_load_does_not_add_new_column(loaded, resent):
    write_landing_file(
        resent,
        "2023-03",
        [make_trip(total_amount="abc")],
        {**TYPES_WITH_FEE, **TYPES_WITH_STRING_AMOUNT},
    )
    with pytest.raises(InvalidValueError):
        bronze.load_periods(loaded, resent, ["2023-03"], T2, allow_new_columns=True)
    assert "fee" not in loaded.bronze.read().columns


def test_full_load_keeps_extra_column_present_in_all_files(loaded, resent):
    write_landing_file(resent, "2023-03", [make_trip(fee=0.75)], TYPES_WITH_FEE)
    bronze.load_full(loaded, resent, T2)
    assert collect_sorted_rows(loaded.bronze.read().select("fee")) == [(0.75,)]


def test_merge_replaces_only_rows_with_matching_keys(loaded, landing, resent):
    existing_rows = [
        make_trip(vendorid=None, total_amount=amount) for amount in (3, 4)
    ] + make_trips_with_amounts(5)
    write_landing_file(landing, "2023-03", existing_rows)
    bronze.load_periods(loaded, landing, ["2023-03"], T1)
    write_landing_file(
        resent, "2023-03", [make_trip(vendorid=None, total_amount=6)] * 3
    )
    write_landing_file(resent, "2023-02", [])
    february_mtimes = get_file_mtimes(loaded.bronze, "year=2023/month=02")
    for _ in range(2):
        bronze.merge_files(loaded, resent, ["2023-02", "2023-03"], T2)
        march_records = [("2023-03", 5.0, T1), *[("2023-03", 6.0, T2)] * 3]
        assert collect_load_records(loaded.bronze) == INITIAL_RECORDS + march_records
    assert get_file_mtimes(loaded.bronze, "year=2023/month=02") == february_mtimes


@pytest.mark.parametrize("stop", range(3))
def test_batched_full_load_resumes_from_failed_batch(loaded, resent, stop):
    periods = ["2023-02", "2023-03", "2023-04"]
    for period in periods:
        write_landing_file(resent, period, make_trips_with_amounts(7, 7))
    write_landing_file(
        resent,
        periods[stop],
        [make_trip(total_amount="abc")] * 2,
        TYPES_WITH_STRING_AMOUNT,
    )
    with pytest.raises(InvalidValueError):
        bronze.load_full_in_batches(loaded, resent, T2, periods_per_step=1)

    write_landing_file(resent, periods[stop], make_trips_with_amounts(7, 7))
    assert bronze.load_full_in_batches(loaded, resent, T2, 1) == parse_periods(
        periods[stop:]
    )
    assert collect_load_records(loaded.bronze) == [
        (period, 7.0, T2) for period in periods for _ in range(2)
    ]
    assert bronze.load_full_in_batches(loaded, resent, T2, 1) == []


def test_restart_rewrites_partially_loaded_period(loaded, landing):
    write_landing_file(landing, "2023-02", make_trips_with_amounts(2, 2))
    assert bronze.load_full_in_batches(loaded, landing, T1) == [Period(2023, 2)]
    assert collect_load_records(loaded.bronze) == [*INITIAL_RECORDS, INITIAL_RECORDS[1]]


def test_text_load_flags_malformed_values_and_keeps_raw_text(loaded, resent):
    # The malformed values are synthetic.
    rows = [{"total_amount": " 3.5 "}, {"total_amount": "1,50 ", "vendorid": "N/A"}]
    write_landing_file(resent, "2024-07", rows, dict.fromkeys(TAXI.types, "string"))
    for _ in range(2):
        bronze.load_text(loaded, resent, ["2024-07"], T2)
    assert collect_sorted_rows(
        loaded.bronze.read().select("total_amount", "bad_columns")
    ) == [
        (1.0, None),
        (2.0, None),
        (3.5, ""),
        (None, "vendorid,total_amount"),
    ]
    raw_df = loaded.unreadable.read().select(
        "vendorid", "total_amount", "year", "month"
    )
    assert collect_sorted_rows(raw_df) == [("N/A", "1,50 ", "2024", "07")]


def test_uploads_stay_pending_until_load_succeeds(spark, loaded, resent):
    upload_log = [
        ("yellow_tripdata_2023-01.parquet", T1),
        ("yellow_tripdata_2023-02.parquet", T2),
    ]
    uploads_df = create_metadata_df(
        spark, upload_log, "file_name string, uploaded_at timestamp_ntz"
    )
    with pytest.raises(MissingFileError):
        bronze.load_new_uploads(loaded, resent, uploads_df, T2, since=T1)
    write_landing_file(resent, "2023-02", make_trips_with_amounts(9))
    assert bronze.load_new_uploads(loaded, resent, uploads_df, T2, since=T1) == [
        Period(2023, 2)
    ]

    files_before = set(local_path(loaded.namespace.location).rglob("*"))
    assert bronze.load_new_uploads(loaded, resent, uploads_df, T3, since=T1) == []
    assert set(local_path(loaded.namespace.location).rglob("*")) == files_before
    assert collect_load_records(loaded.bronze) == [
        INITIAL_RECORDS[0],
        ("2023-02", 9.0, T2),
    ]


def test_schema_drift_report_includes_missing_columns(landing):
    write_landing_file(
        landing, "2023-01", [], {"A": "int", "b": "double", "more": "string"}
    )
    report_df = detect_schema_drift(landing, {"a": "bigint", "b": "double", "c": "int"})
    assert collect_sorted_rows(report_df.drop("source_file")) == [
        ("A", 1, "int", "bigint", "retyped", True),
        ("b", 2, "double", "double", "same", False),
        ("c", None, None, "int", "missing", False),
        ("more", 3, "string", None, "extra", False),
    ]


@pytest.mark.parametrize(
    ("name", "kind", "fits", "changes"),
    [
        ("pulocationid", "double", 132.0, 132.7),
        ("passenger_count", "bigint", 2**60, 2**53 + 1),
        ("total_amount", "bigint", -(2**63), 2**63 - 1),
    ],
)
def test_rejects_lossy_casts(loaded, landing, name, kind, fits, changes):
    rows = [make_trip(**{name: value}) for value in (None, fits, changes)]
    write_landing_file(landing, "2023-01", rows, {**TAXI.types, name: kind})
    with pytest.raises(
        InvalidValueError, match=f"{name} of period 2023-01: {changes} "
    ):
        bronze.load_full(loaded, landing, T2)
    assert collect_load_records(loaded.bronze) == INITIAL_RECORDS


def test_reads_each_part_file_with_its_own_schema(loaded, resent):
    write_landing_part(resent, "2023-03", make_trips_with_amounts(3))
    write_landing_part(
        resent,
        "2023-03",
        make_trips_with_amounts(4),
        {**TAXI.types, "total_amount": "bigint"},
    )
    bronze.load_periods(loaded, resent, ["2023-03"], T2)
    write_landing_part(
        resent, "2023-03", make_trips_with_amounts(5), TYPES_WITHOUT_AMOUNT
    )
    with pytest.raises(
        MissingColumnError, match="total_amount is missing from .*03.parquet/part-2"
    ):
        bronze.load_periods(loaded, resent, ["2023-03"], T3)
    assert collect_load_records(loaded.bronze) == [
        *INITIAL_RECORDS,
        ("2023-03", 3.0, T2),
        ("2023-03", 4.0, T2),
    ]


def test_extract_unpacks_safe_file_names_and_logs_unsafe_ones(spark, landing, caplog):
    safe_names = [".hidden", "100% = a copy (1).parquet", "x" * 230]
    rows = [(name, 1) for name in [*safe_names, "../escape", "..", "x" * 300, "", None]]
    extract = Extract(
        create_metadata_df(spark, rows, "source_file string, n int"), TAXI.naming
    )
    assert extract.unpack(landing) == sorted(landing.path.entries()) == safe_names
    assert "unsafe names" in caplog.text
