"""Test random load sequences against an in-memory reference model of the lake."""

import random
from datetime import timedelta

import pytest

from tests.support import T1, collect_load_records, write_landing_file, make_trip
from tierwell import TAXI, LandingFolder
from tierwell.plans import bronze, silver, upkeep

PERIODS = ["2022-12", "2023-01", "2023-10"]
LOADS = ["full", "reload", "reload", "append", "append", "merge", "merge", "merge"]


def generate_random_files(rng):
    def make_random_trip():
        return make_trip(
            vendorid=rng.choice([1, 2, None]),
            passenger_count=rng.choice([0, 1]),
            total_amount=float(rng.randrange(100)),
        )

    return {
        period: [make_random_trip() for _ in range(rng.choice([0, 1, 1, 4]))]
        for period in rng.sample(PERIODS, 2)
    }


def run_load(mode, lake, landing, loaded_at):
    if mode == "full":
        bronze.load_full(lake, landing, loaded_at)
    else:
        loaders = {"reload": bronze.load_periods, "append": bronze.append_files}
        loaders.get(mode, bronze.merge_files)(
            lake, landing, landing.periods(), loaded_at
        )


def is_row_retained(mode, rows_by_period, period, row):
    if mode == "merge":
        return all(
            row["vendorid"] != new_row["vendorid"]
            for new_row in rows_by_period.get(period, [])
        )
    return mode == "append" or (mode == "reload" and period not in rows_by_period)


def to_load_records(entries, min_passengers=0):
    return sorted(
        (period, row["total_amount"], loaded_at)
        for period, row, loaded_at in entries
        if row["passenger_count"] >= min_passengers
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_bronze_and_silver_match_reference_model_after_random_loads(
    spark, lake, tmp_path, seed
):
    rng, expected = random.Random(seed), []
    for step, mode in enumerate(rng.sample(LOADS, len(LOADS))):
        rows_by_period, loaded_at = generate_random_files(rng), T1 + timedelta(
            days=step
        )
        landing = LandingFolder(spark, tmp_path / f"landing-{step}", TAXI.naming)
        for period, rows in rows_by_period.items():
            write_landing_file(landing, period, rows)
        run_load(mode, lake, landing, loaded_at)
        if rng.random() < 0.25:
            upkeep.compact(lake.bronze, max_file_rows=3)

        expected = [
            entry
            for entry in expected
            if is_row_retained(mode, rows_by_period, *entry[:2])
        ]
        expected += [
            (period, row, loaded_at)
            for period in rows_by_period
            for row in rows_by_period[period]
        ]
        assert collect_load_records(lake.bronze) == to_load_records(expected)
        assert set(map(str, lake.bronze.periods())) == {
            period for period, _, _ in expected
        }
        if rng.random() < 0.7:
            silver.refresh_incrementally(lake)
            assert collect_load_records(lake.silver) == to_load_records(
                expected, min_passengers=1
            )
