"""Test helpers for building synthetic trip data and comparing results."""

from __future__ import annotations

import io
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tierwell import TAXI, LandingFolder, Period
from tierwell.analytics.trips import filter_valid_trips
from tierwell.datasets.taxi import DROPOFF, PICKUP
from tierwell.plans.bronze import build_bronze_rows
from tierwell.sources.extract import Extract
from tierwell.tables.table import Table

T1, T2, T3 = (datetime(2025, 4, day, 6, tzinfo=UTC) for day in (1, 2, 3))

FILE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in TAXI.types.items())

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_trip(
    pickup: str | datetime = "2023-05-10 08:00",
    minutes: float = 10,
    **overrides: object,
) -> dict:
    """Build a trip record from valid defaults, with ``overrides`` applied."""
    start = parse_timestamp(pickup) if isinstance(pickup, str) else pickup
    defaults = {
        "vendorid": 1,
        PICKUP: start,
        DROPOFF: start + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "total_amount": 10.0,
    }
    return {**dict.fromkeys(TAXI.types, 0.0), **defaults, **overrides}


def make_arrow_table(
    rows: Iterable[dict], types: Mapping[str, str] = TAXI.types
) -> pa.Table:
    """Build an Arrow table with the given schema, looking up values by lowercase column name."""
    rows = list(rows)
    return pa.table(
        {
            name: pa.array([row.get(name.lower()) for row in rows], ARROW_TYPES[dtype])
            for name, dtype in types.items()
        }
    )


def local_path(path: object) -> Path:
    return Path(str(path).removeprefix("file:"))


def write_landing_file(
    landing: LandingFolder,
    period: str,
    rows: Iterable[dict],
    types: Mapping[str, str] = TAXI.types,
) -> Path:
    """Write a monthly Parquet file to the landing folder, overwriting any existing one."""
    file = local_path(landing.path) / landing.naming.name_of(Period.parse(period))
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, types), file)
    return file


def write_landing_part(
    landing: LandingFolder,
    period: str,
    rows: Iterable[dict],
    types: Mapping[str, str] = TAXI.types,
) -> None:
    """Add a Parquet part file to a month that is delivered as a folder."""
    folder = local_path(landing.path) / landing.naming.name_of(Period.parse(period))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, types),
        folder / f"part-{len(list(folder.iterdir()))}.parquet",
    )


def make_extract_table(
    rows_by_period: Mapping[str, Iterable[dict]], types: Mapping[str, str] = TAXI.types
) -> pa.Table:
    """Build an extract as an Arrow table, tagging each row with its period's source file."""
    rows = [
        {**row, "source_file": f"yellow_tripdata_{period}.parquet"}
        for period, rows in rows_by_period.items()
        for row in rows
    ]
    return make_arrow_table(rows, {"source_file": "string", **types})


def make_extract(
    spark: SparkSession, rows_by_period: Mapping[str, Iterable[dict]]
) -> Extract:
    df = spark.createDataFrame(
        make_extract_table(rows_by_period), f"source_file string, {FILE_SCHEMA}"
    )
    return Extract(df, TAXI.naming)


def make_bronze_df(
    spark: SparkSession, rows_by_period: Mapping[str, Iterable[dict]]
) -> DataFrame:
    return build_bronze_rows(TAXI, make_extract(spark, rows_by_period).scan(), T1)


def make_trips_df(
    spark: SparkSession, rows_by_period: Mapping[str, Iterable[dict]]
) -> DataFrame:
    return filter_valid_trips(make_bronze_df(spark, rows_by_period))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    rows = map(tuple, df.collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_load_records(
    source: Table | DataFrame,
) -> list[tuple[str, float, datetime]]:
    """Return a sorted list of each row's (period, total amount, load timestamp)."""
    source = source if isinstance(source, DataFrame) else source.read()
    rows = collect_sorted_rows(
        source.selectExpr("year", "month", "total_amount", "unix_seconds(dat_import)")
    )
    return [
        (
            str(Period(int(year), int(month))),
            amount,
            datetime.fromtimestamp(epoch_seconds, UTC),
        )
        for year, month, amount, epoch_seconds in rows
    ]


def get_file_mtimes(table: Table, partition_path: str = "") -> dict[Path, int]:
    """Map the table's data files under ``partition_path`` to their modification times."""
    folder = local_path(table.location) / partition_path
    return {file: file.stat().st_mtime_ns for file in folder.rglob("part-*.parquet")}


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as conn:
        for file in data_dir.glob("*.parquet"):
            conn.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows in any order, tolerating float error from summation order."""
    actual = _cast_timestamps_to_utc(actual)
    expected = _cast_timestamps_to_utc(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        assert actual_col.is_null().equals(expected_col.is_null()), field.name
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name


def _cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    dtypes = [
        ARROW_TYPES["timestamp"] if getattr(dtype, "tz", None) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes, strict=True)))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def make_trips_with_amounts(*amounts: float) -> list[dict]:
    """Build one valid trip for each total amount."""
    return [make_trip(total_amount=amount) for amount in amounts]
