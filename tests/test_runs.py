"""Tests that silver and gold stay in sync with every kind of change to bronze."""

import math
from dataclasses import replace

import pytest

from tests.support import (
    T1,
    T2,
    T3,
    make_trips_with_amounts,
    collect_load_records,
    write_landing_file,
    get_file_mtimes,
    make_trip,
    collect_sorted_rows,
)
from tierwell import TAXI, Period, resume_lake, run_lake
from tierwell.datasets.taxi import AMOUNT_VIEW, PASSENGERS_VIEW
from tierwell.errors import InvalidArgumentError, InvalidValueError, MissingColumnError
from tierwell.operators.rules import Rule
from tierwell.periods import parse_periods
from tierwell.plans import bronze, silver
from tierwell.plans.erasure import erase
from tierwell.plans.gate import QualityGate
from tierwell.plans.status import period_status

INVALID_TRIP = make_trip(passenger_count=0, total_amount=99.0)


@pytest.fixture
def built(lake, landing):
    write_landing_file(
        landing,
        "2022-05",
        [make_trip("2022-04-30 23:00", passenger_count=4, total_amount=30.0)],
    )
    write_landing_file(landing, "2023-01", [*make_trips_with_amounts(1), INVALID_TRIP])
    write_landing_file(landing, "2023-05", make_trips_with_amounts(10, -4))
    run_lake(
        TAXI,
        landing.path,
        lake.namespace,
        periods=["ignored in full mode"],
        loaded_at=T1,
    )
    return lake


def assert_silver_matches_rebuild(lake):
    assert collect_load_records(lake.silver) == collect_load_records(
        TAXI.silver.curate(lake.bronze.read())
    )


def test_views_group_by_file_month_across_years(built):
    views = {
        name: view.drop("dat_import").collect() for name, view in built.views().items()
    }
    assert views[AMOUNT_VIEW] == [(1, 1.0), (5, 12.0)]
    assert views[PASSENGERS_VIEW] == [(8, "AM", 1.0), (23, "PM", 4.0)]


def test_incremental_run_rewrites_only_requested_silver_partitions(built, landing):
    mtimes_before = get_file_mtimes(built.silver, "year=2022")
    write_landing_file(landing, "2023-05", make_trips_with_amounts(20))
    views = run_lake(
        TAXI, landing.path, built.namespace, "incremental", ["2023-05"], T2
    )
    assert views[AMOUNT_VIEW].drop("dat_import").collect() == [
        (1, 1.0),
        (5, 30.0),
        (5, 20.0),
    ]
    assert get_file_mtimes(built.silver, "year=2022") == mtimes_before


def test_incremental_run_works_on_empty_lake(lake, landing):
    write_landing_file(landing, "2023-01", make_trips_with_amounts(1))
    write_landing_file(landing, "2023-02", make_trips_with_amounts(2))
    run_lake(TAXI, landing.path, lake.namespace, "incremental", ["2023-02"], T1)
    assert collect_load_records(lake.silver) == [("2023-02", 2.0, T1)]


def test_incremental_run_completes_interrupted_run(built, landing):
    write_landing_file(landing, "2023-01", make_trips_with_amounts(2))
    bronze.load_periods(built, landing, ["2023-01"], T2)
    run_lake(TAXI, landing.path, built.namespace, "incremental", ["2023-05"], T3)
    assert_silver_matches_rebuild(built)


def test_run_rejects_invalid_mode(lake, landing):
    with pytest.raises(InvalidArgumentError, match="ful"):
        run_lake(TAXI, landing.path, lake.namespace, "ful")


def test_resume_detects_changed_new_emptied_and_invalidated_periods(built, resent):
    files = {
        "2022-05": [],
        "2023-01": [INVALID_TRIP],
        "2023-05": make_trips_with_amounts(5),
        "2023-06": make_trips_with_amounts(6),
    }
    for period, rows in {**files, "2023-07": [INVALID_TRIP]}.items():
        write_landing_file(resent, period, rows)
    bronze.load_periods(built, resent, resent.periods(), T2)
    assert resume_lake(built) == parse_periods(files)
    assert_silver_matches_rebuild(built)
    mtimes_after_resume = get_file_mtimes(built.silver)
    assert resume_lake(built) == []
    assert get_file_mtimes(built.silver) == mtimes_after_resume


def test_resume_detects_correction_that_only_removes_silver_row(built, resent):
    write_landing_file(
        resent, "2023-06", [make_trip(vendorid=1), make_trip(vendorid=2)]
    )
    run_lake(TAXI, resent.path, built.namespace, "incremental", ["2023-06"], T2)
    write_landing_file(resent, "2023-06", [make_trip(vendorid=2, passenger_count=0)])
    bronze.merge_files(built, resent, ["2023-06"], T3)
    assert resume_lake(built) == [Period(2023, 6)]
    assert_silver_matches_rebuild(built)


def test_resume_detects_changes_with_same_load_timestamp(built, resent):
    write_landing_file(resent, "2023-01", make_trips_with_amounts(2, 3))
    write_landing_file(resent, "2023-05", make_trips_with_amounts(10, -5))
    bronze.append_files(built, resent, ["2023-01"], T1)
    bronze.load_periods(built, resent, ["2023-05"], T1)
    assert resume_lake(built) == parse_periods(["2023-01", "2023-05"])
    assert_silver_matches_rebuild(built)


def test_changed_rule_with_same_name_reprocesses_existing_periods(built):
    for limit, expected_amounts in (
        (20, [1, -4, 10]),
        (5, [1, -4]),
        (99, [30, 1, -4, 10]),
    ):
        rule = Rule(
            "too_dear", "total_amount", lambda total, limit=limit: total < limit
        )
        curation = replace(TAXI.silver, rules=[*TAXI.silver.rules, rule])
        silver.refresh_incrementally(
            replace(built, dataset=replace(TAXI, silver=curation))
        )
        assert [
            amount for _, amount, _ in collect_load_records(built.silver)
        ] == expected_amounts


def test_noop_resume_reads_no_data_files(built):
    for file in {**get_file_mtimes(built.bronze), **get_file_mtimes(built.silver)}:
        file.write_text("made up for the test: reading this would fail")
    assert resume_lake(built) == []


def test_erasure_applies_to_all_layers_and_persists_after_reload(built, landing):
    def get_unaffected_mtimes():
        may_mtimes = get_file_mtimes(built.bronze, "year=2023/month=05")
        return may_mtimes | get_file_mtimes(built.silver, "year=2023")

    silver.rebuild(built, keep_rejected=True)
    mtimes_before = get_unaffected_mtimes()
    predicate = "nullif(total_amount, 1) >= 30"
    assert erase(built, predicate) == parse_periods(["2022-05", "2023-01"])
    assert erase(built, predicate) == []
    assert get_unaffected_mtimes() == mtimes_before
    expected = [("2023-01", 1.0, T1), ("2023-05", -4.0, T1), ("2023-05", 10.0, T1)]
    assert (
        collect_load_records(built.bronze),
        collect_load_records(built.quarantine),
    ) == (expected, [])
    run_lake(TAXI, landing.path, built.namespace, loaded_at=T1)
    assert (
        collect_load_records(built.bronze)
        == collect_load_records(built.silver)
        == expected
    )


def test_rebuild_removes_stale_periods(built):
    built.bronze.drop_periods([Period(2022, 5)])
    silver.rebuild(built)
    assert built.silver.periods() == parse_periods(["2023-01", "2023-05"])


def test_failed_rebuild_leaves_silver_unchanged(built, landing):
    before = collect_load_records(built.silver)
    write_landing_file(landing, "2023-05", [make_trip(passenger_count=math.nan)])
    bronze.load_periods(built, landing, ["2023-05"], T2)
    with pytest.raises(
        InvalidValueError, match="passenger_count of period 2023-05: NaN"
    ):
        silver.rebuild(built)
    built.bronze.replace_all(built.bronze.read().drop("vendorid"))
    with pytest.raises(MissingColumnError, match="vendorid"):
        silver.rebuild(built)
    assert collect_load_records(built.silver) == before


def test_quarantine_stays_in_sync_once_enabled(built, landing):
    silver.rebuild(built, keep_rejected=True)
    assert collect_load_records(built.quarantine) == [("2023-01", 99.0, T1)]
    write_landing_file(landing, "2023-01", make_trips_with_amounts(1))
    write_landing_file(landing, "2023-07", [INVALID_TRIP])
    bronze.load_periods(built, landing, ["2023-01", "2023-07"], T2)
    resume_lake(built)
    assert collect_load_records(built.quarantine) == [("2023-07", 99.0, T2)]
    assert sorted(
        collect_load_records(built.silver) + collect_load_records(built.quarantine)
    ) == collect_load_records(built.bronze)


def test_quarantine_schema_evolves_with_bronze(built, landing):
    silver.rebuild(built, keep_rejected=True)
    write_landing_file(
        landing,
        "2025-01",
        [{**INVALID_TRIP, "fee": 0.75}],
        {**TAXI.types, "fee": "double"},
    )
    run_lake(TAXI, landing.path, built.namespace, "incremental", ["2025-01"], T2, True)
    assert collect_sorted_rows(built.quarantine.read().select("year", "fee")) == [
        ("2023", None),
        ("2025", 0.75),
    ]


@pytest.mark.parametrize(
    ("old", "new", "valid", "passes"),
    [
        (125, 100, 85, True),
        (126, 100, 85, False),
        (125, 100, 84, False),
        (0, 1, 1, True),
    ],
)
def test_quality_gate_thresholds_are_inclusive(old, new, valid, passes):
    assert QualityGate().passes(old, new, valid) == passes


def test_file_failing_quality_gate_is_not_loaded_into_bronze_or_silver(built, resent):
    write_landing_file(resent, "2023-01", [*make_trips_with_amounts(3), INVALID_TRIP])
    write_landing_file(resent, "2023-05", make_trips_with_amounts(3))
    write_landing_file(resent, "2023-06", make_trips_with_amounts(3))
    before = collect_load_records(built.bronze)
    assert collect_sorted_rows(QualityGate().publish(built, resent, T2)) == [
        (2023, 1, 2, 2, 1, "held", 1),
        (2023, 5, 2, 1, 1, "held", 2),
        (2023, 6, 0, 1, 1, "published", 1),
    ]
    assert collect_load_records(built.bronze) == [*before, ("2023-06", 3.0, T2)]
    assert_silver_matches_rebuild(built)


def test_status_reports_next_step_per_period(built, resent):
    write_landing_file(resent, "2023-01", make_trips_with_amounts(3))
    write_landing_file(resent, "2023-05", make_trips_with_amounts(10, -4))
    write_landing_file(resent, "2023-06", make_trips_with_amounts(3))
    bronze.load_periods(built, resent, ["2023-01"], T2)
    assert collect_sorted_rows(period_status(built, resent)) == [
        (2022, 5, 0, 1, 1, "find_file"),
        (2023, 1, 1, 1, 1, "curate"),
        (2023, 5, 2, 2, 2, "none"),
        (2023, 6, 1, 0, 0, "load"),
    ]


def get_next_steps(lake, source):
    return [row.next_step for row in period_status(lake, source).collect()]


def test_status_treats_missing_layers_and_folders_as_empty(lake, landing, resent):
    assert get_next_steps(lake, landing) == []
    write_landing_file(landing, "2023-01", make_trips_with_amounts(1))
    assert get_next_steps(lake, landing) == ["load"]
    bronze.load_full(lake, landing, T1)
    assert get_next_steps(lake, landing) == ["curate"]
    silver.rebuild(lake)
    assert (get_next_steps(lake, landing), get_next_steps(lake, resent)) == (
        ["none"],
        ["find_file"],
    )


def test_status_distinguishes_corrected_from_reordered_and_merged_files(built, landing):
    write_landing_file(landing, "2022-05", [make_trip(vendorid=2)])
    bronze.merge_files(built, landing, ["2022-05"], T2)
    resume_lake(built)
    write_landing_file(landing, "2023-01", [*make_trips_with_amounts(2), INVALID_TRIP])
    write_landing_file(landing, "2023-05", make_trips_with_amounts(-4, 10))
    assert get_next_steps(built, landing) == ["none", "load", "none"]
