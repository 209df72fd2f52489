"""A small data folder in which every awkward case is common. All of it is made up for the tests,
including the deliberately corrupted text and the hostile file names."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    make_arrow_table,
    parse_timestamp,
    make_extract_table,
    make_trip,
)
from tierwell import TAXI
from tierwell.datasets.taxi import DROPOFF, PICKUP

INITIAL_TYPES = {
    {"vendorid": "VendorID", "pulocationid": "PULocationID"}.get(name, name): dtype
    for name, dtype in {**TAXI.types, "payment_type": "bigint"}.items()
}
RETYPED_TYPES = {
    **INITIAL_TYPES,
    "VendorID": "int",
    "passenger_count": "bigint",
    "ratecodeid": "bigint",
}

ZONES = [1, 2, 3, 4, 5, -7, 2**53, 2**53 + 1]
INVALID_FILE_NAMES = [
    "yellow_tripdata_2023-02.parquet.tmp",
    "yellow_tripdata_2023-01.parquet\n",
    "yellow_tripdata_2023-13.parquet",
    "yellow_tripdata_2023-00.parquet",
    "Yellow_Tripdata_2021-01.parquet",
    " yellow_tripdata_2023-01.parquet",
    "yellow_tripdata_２０２３-01.parquet",
    "yellow_tripdata_2023-05xparquet",
    "../yellow_tripdata_2023-05.parquet",
    "",
    "x" * 400,
]
EDGE_CASE_STRINGS = [
    *(
        "",
        "   ",
        " 7 ",
        "\t7",
        "7\n",
        "7 ",
        "７",
        "+7",
        "-0",
        "007",
        "2.0",
        "1,50",
        ".5",
        "5.",
    ),
    *(
        "1e3",
        "1E-2",
        "1e",
        "1e999",
        "1e-999",
        "1d",
        "0x10",
        "NaN",
        "Infinity",
        "N/A",
        "9" * 400,
    ),
    *("2147483647", "2147483648", "-9223372036854775808", "9223372036854775808"),
    *(
        "2024-02-29 23:59:59",
        "2023-02-29 00:00:00",
        "0001-01-01 00:00:00",
        "0000-01-01 00:00:00",
    ),
    *(
        "1582-10-10 12:00:00",
        "2024-03-10 02:30:00",
        "2024-07-01 24:00:00",
        "2024-07-01 10:00:60",
    ),
    *(
        "2024-07-01T10:00:00",
        "2024-07-01",
        "2024-7-01 10:00:00",
        "2024-07-01 10:00:00.5",
    ),
]
# Nonexistent and ambiguous New York times (DST), plus timestamps from incorrect meter clocks.
EDGE_CASE_PICKUPS = [
    "2023-03-12 02:30",
    "2022-11-06 01:30",
    "1969-12-31 23:59:59.5",
    "2036-02-07 06:00",
]
DURATIONS_MINUTES = [
    5,
    5,
    7.5,
    12,
    30,
    0,
    -3,
    0.01,
    12 * 60,
    12 * 60 + 1e-5,
    24 * 60,
    24 * 60 + 1e-5,
]


def _generate_monthly_trips(rng: random.Random, period: str, count: int) -> list[dict]:
    month_start = parse_timestamp(f"{period}-01")
    rows = []
    for _ in range(count):
        offset = timedelta(
            days=rng.choice([-40, -2, 0, 0, 1, 2, 7, 14, 27, 33]),
            hours=rng.choice([0, 5, 6, 11, 12, 17, 18, 23]),
            microseconds=rng.choice([0, 0, 1, 55 * 60 * 10**6, 3600 * 10**6 - 1]),
        )
        pickup = (
            parse_timestamp(rng.choice(EDGE_CASE_PICKUPS))
            if rng.random() < 0.05
            else month_start + offset
        )
        fare = rng.choice([0.0, 8.25, 8.25, 9.5, 10.0, 12.75, 4096.0])
        row = make_trip(
            pickup,
            rng.choice(DURATIONS_MINUTES),
            vendorid=rng.choice([1, 2, 2]),
            passenger_count=rng.choice([1, 1, 1, 2, 5, 0, -1, 0.9, 1.9]),
            trip_distance=rng.choice(
                [0.0, 1.5, 3.0, 500.0, 500.5, -1.0, math.nan, math.inf]
            ),
            store_and_fwd_flag=rng.choice(["N", "N", "n", "N ", "", "Y" + "~" * 300]),
            pulocationid=rng.choice(ZONES[:3] + ZONES),
            dolocationid=rng.choice([*ZONES, 99]),
            payment_type=rng.choice([1, 1, 2]),
            fare_amount=fare,
            tip_amount=rng.choice([0.0, 0.0, 0.125, 2.0]),
            tolls_amount=rng.choice([0.0, 0.0, 0.0, -0.125, math.nan, -math.inf]),
            total_amount=fare + rng.choice([0, 0, 2]),
        )
        if rng.random() < 0.3:
            row[rng.choice(list(TAXI.types))] = None
        rows += [row] * rng.choice([1, 1, 1, 2, 3])
        if row["total_amount"] is not None and rng.random() < 0.15:
            rows += [{**row, "total_amount": -row["total_amount"]}] * rng.choice(
                [1, 2, 4]
            )
    return [*rows, dict.fromkeys(TAXI.types)]


def _stringify_row(rng: random.Random, row: dict) -> dict:
    def stringify_value(value: object) -> str | None:
        if rng.random() < 0.25:
            return rng.choice(EDGE_CASE_STRINGS)
        if isinstance(value, datetime):
            return value.strftime("%Y-%m-%d %H:%M:%S")
        return None if value is None else str(value)

    return {name: stringify_value(value) for name, value in row.items()}


def _generate_trip_tables(rng: random.Random) -> dict[str, pa.Table]:
    def generate_files(*periods: str) -> dict[str, list[dict]]:
        return {period: _generate_monthly_trips(rng, period, 90) for period in periods}

    def apply_schema_changes(files: dict[str, list[dict]]) -> dict[str, list[dict]]:
        for row in (row for rows in files.values() for row in rows):
            row["passenger_count"] = row["passenger_count"] and int(
                row["passenger_count"]
            )
            row["cbd_congestion_fee"] = rng.choice([None, 0.0, 0.75])
        return files

    initial = generate_files("2021-12", "2022-01", "2022-05", "2022-08")
    initial |= generate_files("2023-01", "2023-03", "2023-04", "2023-05")
    initial["2022-05"] += [make_trip("2022-05-02 23:55", total_amount=7.0)] * 400
    initial["2022-06"] = [
        make_trip("2022-06-02", total_amount=5.5),
        make_trip("2022-06-02", total_amount=-5.5),
    ]
    initial["2022-07"] = [
        make_trip("2022-07-02", total_amount=total) for total in (3, math.nan, math.inf)
    ]
    initial["2022-09"] = [
        make_trip(passenger_count=0),
        make_trip(**{PICKUP: None}),
        make_trip(**{DROPOFF: None}),
    ]
    initial["2023-04"] += initial["2022-01"][:30]
    initial["2023-05"] += [
        {**row, "total_amount": -row["total_amount"]}
        for row in initial["2021-12"][:30]
        if row["total_amount"]
    ]
    resent = generate_files("2023-01", "2023-06")
    resent["2023-01"] += initial["2023-01"][10:]
    resent["2023-03"] = initial["2023-03"][:20]
    resent["2023-05"] = initial["2023-05"][:40] + [make_trip(tip_amount=1.0)] * 300
    invalid_file_trips = make_arrow_table(
        [{**make_trip(), "source_file": name} for name in INVALID_FILE_NAMES],
        {"source_file": "string", **INITIAL_TYPES},
    )
    stringified = {
        "2024-07": [
            _stringify_row(rng, row)
            for row in _generate_monthly_trips(rng, "2024-07", 400)
        ]
    }
    return {
        "trips": pa.concat_tables(
            [make_extract_table(initial, INITIAL_TYPES), invalid_file_trips]
        ),
        "trips_resent": make_extract_table(
            resent, dict(reversed(INITIAL_TYPES.items()))
        ),
        "trips_retyped": make_extract_table(
            apply_schema_changes(generate_files("2024-05", "2024-06")), RETYPED_TYPES
        ),
        "trips_extended": make_extract_table(
            apply_schema_changes(generate_files("2025-01")),
            {**RETYPED_TYPES, "CBD_Congestion_Fee": "double"},
        ),
        "trips_text": make_extract_table(
            stringified, dict.fromkeys(INITIAL_TYPES, "string")
        ),
    }


def _generate_auxiliary_tables(rng: random.Random) -> dict[str, pa.Table]:
    def make_table(rows: list[tuple], **types: str) -> pa.Table:
        return make_arrow_table(
            [dict(zip(types, row, strict=True)) for row in rows], types
        )

    uploads = [
        ("2023-01", "2025-03-24 10:00", "trips"),
        ("2023-01", "2025-04-01 13:00", "trips_resent"),
        ("2023-01", "2025-04-01 13:00", "trips_resent"),
        ("2023-03", "2025-04-01 06:00", "trips_resent"),
        ("2023-05", "2025-04-02 06:00", "trips_resent"),
        ("2023-06", "2025-04-02 06:00:00.000001", "trips_resent"),
        ("2022-08", "2025-04-01 06:00:00.000001", "trips_resent"),
        ("2022-05", "2025-04-01 15:00", "Trips_Resent"),
        ("2022-01", "2025-04-01 15:00", None),
        ("2024-07", "2025-03-24 10:00", "trips_text"),
    ]
    upload_log = [
        (f"yellow_tripdata_{period}.parquet", parse_timestamp(time), table_name)
        for period, time, table_name in uploads
    ]
    upload_log += [
        (name, parse_timestamp("2025-04-01 14:00"), "trips")
        for name in INVALID_FILE_NAMES
    ]
    line_items = [
        (
            i // 3,
            1,
            rng.choice([None, 0.9, -2.0, 1.9, 30.0]),
            rng.choice([None, 10.5, 99.25, 99.25]),
            rng.choice(
                [
                    None,
                    parse_timestamp("1995-12-31 23:59:59"),
                    parse_timestamp("1996-01-01"),
                    parse_timestamp("1998-07-04"),
                ]
            ),
        )
        for i in range(200)
    ]
    zones = [
        (1, "North", "Dock ", "core"),
        (2, "North", "Dock ", "airport"),
        (3, "north", "O'Féy", "Airport"),
        (4, None, None, None),
        (5, "Unknown", "Edge", "airport"),
        (6, "Unused", "Nowhere", "outer"),
    ]
    return {
        "landing_files": make_table(
            [(upload_id, *upload) for upload_id, upload in enumerate(upload_log)],
            upload_id="bigint",
            file_name="string",
            uploaded_at="timestamp_ntz",
            held_in="string",
        ),
        "taxi_zones": make_table(
            zones,
            location_id="bigint",
            borough="string",
            zone_name="string",
            service_zone="string",
        ),
        "lineitem": make_table(
            line_items,
            l_orderkey="bigint",
            l_linenumber="int",
            l_quantity="double",
            l_extendedprice="double",
            l_shipdate="timestamp_ntz",
        ),
    }


def write_edge_case_data(output_dir: Path, seed: int = 1) -> Path:
    rng = random.Random(seed)
    for name, table in (
        _generate_trip_tables(rng) | _generate_auxiliary_tables(rng)
    ).items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir
