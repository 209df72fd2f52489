"""Tests that streaming output is independent of arrival order, batching and failures."""

import os
import random
from datetime import date

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import (
    FILE_SCHEMA,
    T1,
    make_trips_with_amounts,
    parse_timestamp,
    make_bronze_df,
    collect_load_records,
    write_landing_file,
    write_landing_part,
    get_query_plan,
    make_trip,
    collect_sorted_rows,
)
from tierwell import TAXI, Period
from tierwell.analytics.trips import filter_valid_trips
from tierwell.errors import InvalidArgumentError
from tierwell.plans import bronze, merging, silver
from tierwell.streaming import layers, trips
from tierwell.streaming.cutoff import DailyCutoff
from tierwell.streaming.sinks import run_available_now
from tierwell.tables.table import PeriodTable, SectionedTable


@pytest.fixture
def feed(landing, tmp_path):
    """Return a helper that streams files one at a time and runs each micro-batch twice.

    Deleting a batch's commit file simulates a crash between the sink write and the checkpoint
    commit, which makes Spark replay the batch.
    """

    def run_stream(build_writers):
        stream = layers.read_bronze_stream(
            TAXI, landing, StructType.fromDDL(FILE_SCHEMA), T1
        )
        run_available_now(
            landing.spark, build_writers(stream), tmp_path / "checkpoints"
        )

    def stream_files(build_writers, files):
        for batch_id, (period, rows) in enumerate(files.items()):
            file = write_landing_file(landing, period, rows)
            os.utime(file, (0, 2e9 - batch_id * 1e8))
            run_stream(build_writers)
            for commit_file in tmp_path.glob(f"checkpoints/*/commits/*{batch_id}*"):
                commit_file.unlink()
            run_stream(build_writers)

    return stream_files


def test_ingest_writes_exactly_once_and_supports_batch_curation(lake, landing, feed):
    files = {
        "2023-02": make_trips_with_amounts(2, 2),
        "2023-01": make_trips_with_amounts(1),
    }
    feed(lambda stream: layers.ingest(lake, stream), files)
    expected = [("2023-01", 1.0, T1), ("2023-02", 2.0, T1), ("2023-02", 2.0, T1)]
    assert (
        collect_load_records(lake.bronze)
        == collect_load_records(silver.rebuild(lake))
        == expected
    )
    with pytest.raises(InvalidArgumentError, match="written by a stream"):
        bronze.load_periods(lake, landing, ["2023-01"])


def test_ingest_rejects_batch_loaded_table(lake, resent, feed):
    write_landing_file(resent, "2022-01", make_trips_with_amounts(1))
    bronze.load_full(lake, resent, T1)
    with pytest.raises(InvalidArgumentError, match="not written by a stream"):
        feed(
            lambda stream: layers.ingest(lake, stream),
            {"2023-01": make_trips_with_amounts(1)},
        )


def test_curate_routes_each_row_to_silver_or_quarantine(lake, feed):
    files = {
        "2023-01": [*make_trips_with_amounts(1), make_trip(passenger_count=0.9)],
        "2023-02": make_trips_with_amounts(-2),
    }
    feed(lambda stream: layers.curate(lake, stream), files)
    assert collect_load_records(lake.silver) == [
        ("2023-01", 1.0, T1),
        ("2023-02", -2.0, T1),
    ]
    assert collect_sorted_rows(lake.quarantine.read().select("reasons")) == [
        ("no_passengers",)
    ]


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0), (2, 0, 3, 1)])
def test_keeps_latest_delivery_when_files_span_batches(spark, lake, order):
    parts = [
        (
            1,
            {
                "2023-01": make_trips_with_amounts(1),
                "2023-02": make_trips_with_amounts(1),
            },
        ),
        (
            1,
            {
                "2023-01": make_trips_with_amounts(1),
                "2023-02": make_trips_with_amounts(1),
            },
        ),
        (2, {"2023-01": make_trips_with_amounts(2)}),
        (
            2,
            {
                "2023-01": make_trips_with_amounts(2),
                "2023-03": make_trips_with_amounts(2),
            },
        ),
    ]
    for batch_id, (delivery, files) in enumerate(parts[index] for index in order):
        batch_df = make_bronze_df(spark, files).withColumn("delivery", lit(delivery))
        for _ in range(2):
            layers.apply_deliveries(lake.bronze, batch_df, batch_id)
    monthly_counts = collect_sorted_rows(
        lake.bronze.read().groupBy("month", "delivery").count()
    )
    assert monthly_counts == [("01", 2, 2), ("02", 1, 2), ("03", 2, 1)]


def test_single_stream_handles_redeliveries_of_same_period(
    spark, lake, landing, tmp_path
):
    for delivery, expected in ((2, 2.0), (1, 2.0), (10, 10.0)):
        write_landing_file(
            landing.delivery(delivery), "2023-01", make_trips_with_amounts(delivery)
        )
        schema = StructType.fromDDL(FILE_SCHEMA)
        stream = layers.read_bronze_stream(TAXI, landing, schema, T1, by_delivery=True)
        run_available_now(
            spark,
            layers.keep_latest_delivery(lake.bronze, stream),
            tmp_path / "checkpoints",
        )
        assert collect_load_records(lake.bronze) == [("2023-01", expected, T1)]


def test_streaming_metrics_combine_years_across_restarts(namespace, feed):
    table = SectionedTable(namespace, "metrics", "metric")
    files = {
        "2023-05": make_trips_with_amounts(10, 20),
        "2022-05": [make_trip(passenger_count=4, total_amount=-3.0)],
    }
    feed(
        lambda stream: trips.business_metrics(table, filter_valid_trips(stream)), files
    )
    assert collect_sorted_rows(
        table.read().select("metric", "bucket", "trip_count", "metric_value")
    ) == [
        ("daypart_revenue", "Manhã", 3, 27.0),
        ("may_passengers", "08", 3, 2.0),
        ("monthly_amount", "05", 3, 9.0),
    ]


def test_late_trip_updates_hourly_demand_after_far_future_event(namespace, feed):
    table = PeriodTable(namespace, "hours")
    files = {
        "2023-03": [make_trip("2023-03-12 02:30"), make_trip("2036-01-01 00:00")],
        "2023-06": [make_trip("2023-03-12 02:59:59", passenger_count=2)],
    }
    feed(
        lambda stream: trips.zone_hourly_demand(table, filter_valid_trips(stream)),
        files,
    )
    assert collect_sorted_rows(table.read().drop("year", "month")) == [
        (1, parse_timestamp("2023-03-12 02:00"), 2, 3, 20.0),
        (1, parse_timestamp("2036-01-01 00:00"), 1, 1, 10.0),
    ]


def test_deduplicates_records_regardless_of_arrival_gap(namespace, feed):
    table = PeriodTable(namespace, "records")
    record = make_trip(vendorid=None, trip_distance=float("nan"), extra=0.0)
    files = {
        "2023-05": [record, record],
        "2025-01": [{**record, "extra": -0.0}, {**record, "store_and_fwd_flag": "n"}],
    }
    feed(lambda stream: trips.distinct_records(table, TAXI.silver.valid(stream)), files)
    assert collect_sorted_rows(table.read().select("store_and_fwd_flag")) == [
        ("N",),
        ("n",),
    ]


def test_duplicate_lookup_for_late_row_does_not_shuffle_stored_partition(
    spark, namespace
):
    table = PeriodTable(namespace, "records")
    month_df = spark.range(3_000).selectExpr(
        "id",
        "make_date(2023, 1, int(id % 31 + 1)) AS day",
        "2023 AS year",
        "1 AS month",
    )
    merging.append_unseen(table, month_df)
    candidates_df = merging.read_duplicate_candidates(table, month_df.filter("id = 40"))
    assert ") Exchange" not in get_query_plan(candidates_df).partition(") Range")[0]
    assert "EqualTo(day,2023-01-10)" in get_query_plan(candidates_df)
    assert collect_sorted_rows(candidates_df.select("id")) == [(40,)]


def test_refund_is_matched_once_regardless_of_arrival_order(namespace, feed):
    matches, *state_tables = (
        PeriodTable(namespace, name) for name in ("matches", "charges", "refunds")
    )
    totals = {"2023-01": [-1, 2, 3, -3, -3, -4, 0], "2023-02": [1, -2, 3, -3, 5, -0.0]}
    files = {
        period: [
            make_trip(vendorid=None, total_amount=total) for total in totals[period]
        ]
        for period in totals
    }
    feed(
        lambda stream: trips.refund_matches(
            matches, *state_tables, filter_valid_trips(stream)
        ),
        files,
    )
    assert collect_sorted_rows(matches.read().select("refunded_amount")) == [
        (1.0,),
        (2.0,),
        (3.0,),
    ]


def test_deduplication_and_refund_matching_are_independent_of_batching(
    spark, namespace, landing, tmp_path
):
    rng = random.Random(0)
    totals = [[rng.randint(-40, 40) for _ in range(5)] for _ in range(20)]
    for batch_totals in totals:
        rows = [
            make_trip(f"2023-0{n % 2 + 1}-1{abs(n) % 5}", total_amount=n)
            for n in batch_totals
        ]
        write_landing_part(landing, "2023-02", rows)
    stream = layers.read_bronze_stream(
        TAXI, landing, StructType.fromDDL(FILE_SCHEMA), T1, 1
    )
    records, matches, *state_tables = (
        PeriodTable(namespace, f"table_{index}") for index in range(4)
    )
    writers = trips.distinct_records(records, TAXI.silver.valid(stream))
    writers |= trips.refund_matches(matches, *state_tables, filter_valid_trips(stream))
    run_available_now(spark, writers, tmp_path / "checkpoints")
    assert len(list(tmp_path.glob("checkpoints/*/commits/19"))) == 2
    distinct_totals = sorted(
        {total for batch_totals in totals for total in batch_totals}
    )
    assert collect_sorted_rows(records.read().select("total_amount")) == [
        (total,) for total in distinct_totals
    ]
    expected_refunds = [
        (total,) for total in distinct_totals if total > 0 and -total in distinct_totals
    ]
    assert (
        collect_sorted_rows(matches.read().select("refunded_amount"))
        == expected_refunds
    )


def test_closed_days_stay_unchanged_and_future_timestamps_do_not_advance_cutoff(
    namespace, feed
):
    cutoff = DailyCutoff(namespace, grace_days=3)
    files = {
        "2023-01": [
            make_trip("2023-01-27"),
            make_trip("2023-01-31"),
            make_trip("2036-01-01"),
        ],
        "2023-02": [
            make_trip("2023-01-27 23:59"),
            make_trip("2023-01-28"),
            make_trip("2023-02-01"),
        ],
    }
    feed(lambda stream: cutoff.writers(TAXI.silver.curate(stream)), files)
    assert collect_sorted_rows(cutoff.report().drop("revenue", "late_revenue")) == [
        (date(2023, 1, 27), True, 1, 1, "2023-02"),
        (date(2023, 1, 28), False, 1, 0, None),
        (date(2023, 1, 31), False, 1, 0, None),
        (date(2023, 2, 1), False, 1, 0, None),
        (date(2036, 1, 1), False, 1, 0, None),
    ]
    assert collect_load_records(cutoff.late_trips) == [("2023-02", 10.0, T1)]
    assert cutoff.periods_to_reload() == [Period(2023, 2)]


@pytest.mark.parametrize("batches", [[(0, 1, 2)], [(0,), (1,), (2,)], [(2, 1), (0,)]])
def test_lateness_is_independent_of_batching_and_reload_backfills_late_trips(
    spark, namespace, batches
):
    parts = [
        ("2023-01", "2023-01-31"),
        ("2023-01", "2023-01-02"),
        ("2023-03", "2023-01-02"),
    ]

    def make_silver_batch(indices):
        files = {}
        for period, pickup in (parts[index] for index in indices):
            files.setdefault(period, []).append(make_trip(pickup))
        return TAXI.silver.curate(make_bronze_df(spark, files))

    cutoff = DailyCutoff(namespace)
    for batch_id, indices in enumerate(batches):
        cutoff.apply(make_silver_batch(indices), batch_id)
    report_columns = "trip_count", "late_trips", "reload_periods"
    assert collect_sorted_rows(cutoff.report().select(*report_columns)) == [
        (1, 0, None),
        (1, 1, "2023-03"),
    ]
    cutoff.reload(make_silver_batch(range(3)), cutoff.periods_to_reload())
    assert collect_sorted_rows(cutoff.report().select(*report_columns)) == [
        (1, 0, None),
        (2, 0, None),
    ]
    assert collect_load_records(cutoff.late_trips) == []
