"""Test load rollback and concurrent loads."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    T1,
    T2,
    T3,
    make_trips_with_amounts,
    collect_load_records,
    write_landing_file,
    collect_sorted_rows,
)
from tierwell.errors import InvalidArgumentError, MissingFileError
from tierwell.plans import bronze, silver
from tierwell.plans.erasure import erase
from tierwell.plans.overlapping import ConcurrentLoads
from tierwell.plans.undo import ReversibleLoads


def load(loader, landing, amounts_by_period, loaded_at):
    for period, amounts in amounts_by_period.items():
        write_landing_file(landing, period, make_trips_with_amounts(*amounts))
    loader.load_periods(landing, amounts_by_period, loaded_at)


def test_repeated_undo_restores_each_previous_state(lake, landing):
    loader, snapshots = ReversibleLoads(lake), [[]]
    for amounts_by_period, loaded_at in (
        ({"2023-01": [1, 1], "2023-02": [2]}, T1),
        ({"2023-01": [], "2023-03": [3]}, T2),
        ({"2023-01": [4], "2023-02": [5]}, T3),
    ):
        load(loader, landing, amounts_by_period, loaded_at)
        snapshots.append(collect_load_records(lake.bronze))
    for snapshot in reversed(snapshots[:-1]):
        ReversibleLoads(lake).undo_last()
        assert collect_load_records(lake.bronze) == snapshot
    with pytest.raises(InvalidArgumentError, match="no load to undo"):
        loader.undo_last()


def test_undo_skips_failed_load(lake, landing):
    loader = ReversibleLoads(lake)
    load(loader, landing, {"2023-01": [1]}, T1)
    load(loader, landing, {"2023-01": [2]}, T2)
    with pytest.raises(MissingFileError):
        loader.load_periods(landing, ["2023-09"], T3)
    loader.undo_last()
    assert collect_load_records(lake.bronze) == [("2023-01", 1.0, T1)]
    assert collect_sorted_rows(
        loader.history().select("load_number", "undone", "periods")
    ) == [
        (1, False, ["2023-01"]),
        (2, True, ["2023-01"]),
        (3, True, ["2023-09"]),
    ]


def test_undo_does_not_overwrite_later_untracked_load(lake, landing):
    load(ReversibleLoads(lake), landing, {"2023-01": [1]}, T1)
    bronze.load_periods(lake, landing, ["2023-01"], T2)
    with pytest.raises(InvalidArgumentError, match="later load"):
        ReversibleLoads(lake).undo_last()


def test_undo_does_not_restore_erased_rows(lake, landing):
    loader = ReversibleLoads(lake)
    load(loader, landing, {"2023-01": [1, 13]}, T1)
    load(loader, landing, {"2023-01": [2]}, T2)
    erase(lake, "total_amount = 13")
    loader.undo_last()
    assert collect_load_records(lake.bronze) == [("2023-01", 1.0, T1)]


def test_silver_refresh_reads_concurrent_loads_through_bronze_view(lake, landing):
    load(ConcurrentLoads(lake), landing, {"2023-01": [1], "2023-02": [2]}, T1)
    silver.rebuild(lake)
    load(ConcurrentLoads(lake), landing, {"2023-01": [], "2023-03": [3]}, T2)
    assert list(map(str, silver.refresh_incrementally(lake))) == ["2023-01", "2023-03"]
    assert collect_load_records(lake.silver) == [
        ("2023-02", 2.0, T1),
        ("2023-03", 3.0, T2),
    ]
    assert lake.namespace.objects()["bronze_taxi"] == "view"


def test_load_with_latest_timestamp_wins_even_if_empty_and_committed_first(
    lake, landing, resent
):
    loader = ConcurrentLoads(lake)
    assert not lake.bronze.exists()
    load(loader, resent, {"2023-01": [], "2023-02": [3]}, T3)
    snapshot_df = lake.bronze.read()
    load(loader, landing, {"2023-01": [2], "2023-02": [2], "2023-03": [2]}, T2)
    loader.stage(landing, ["2023-01"], T3.replace(year=2030))
    assert collect_load_records(lake.bronze.read()) == [
        ("2023-02", 3.0, T3),
        ("2023-03", 2.0, T2),
    ]
    assert collect_load_records(snapshot_df) == [("2023-02", 3.0, T3)]


def test_concurrent_loads_are_atomic_for_readers(lake, landing):
    loader = ConcurrentLoads(lake)
    amounts_by_period = {"2023-01": [1, 1], "2023-02": [1], "2023-03": [1]}
    load(loader, landing, amounts_by_period, T1)
    timestamps = [T2.replace(hour=hour) for hour in (9, 3, 7, 5, 8, 4)]
    with ThreadPoolExecutor(2) as pool:
        futures = [
            pool.submit(loader.load_periods, landing, amounts_by_period, loaded_at)
            for loaded_at in timestamps
        ]
        while not all(future.done() for future in futures):
            visible_timestamps = [
                loaded_at
                for _, _, loaded_at in collect_load_records(lake.bronze.read())
            ]
            assert visible_timestamps == [visible_timestamps[0]] * 4
        for future in futures:
            future.result()
    assert [
        loaded_at for _, _, loaded_at in collect_load_records(lake.bronze.read())
    ] == [max(timestamps)] * 4
