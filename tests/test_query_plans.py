"""Test the physical plan properties required to run at scale."""

import re

import pytest

from tests.support import (
    T1,
    make_trips_with_amounts,
    write_landing_file,
    get_query_plan,
    make_trip,
    make_trips_df,
)
from tierwell import TAXI, Period, run_lake
from tierwell.analytics import business
from tierwell.datasets.taxi import PASSENGERS_VIEW
from tierwell.jobs.catalog import discover_jobs
from tierwell.periods import in_periods
from tierwell.plans.bronze import build_bronze_rows

SINGLE_SCAN_JOBS = [
    "monthly_mean_amount",
    "may_hourly_passengers",
    "daypart_demand",
    "monthly_trend",
    "monthly_mean_by_pickup",
    "weekday_hour_profile",
    "payment_tip_summary",
    "refund_netting",
    "top_zones_by_daypart",
    "borough_flow_matrix",
    "zone_hourly_net_flow",
    "peak_concurrent_trips",
    "out_of_period_trips",
    "trip_plausibility_report",
    "vendor_feed_gaps",
]


def get_scanned_columns(plan: str) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [
        {field.split(":")[0].lower() for field in schema.split(",")}
        for schema in schemas
    ]


@pytest.mark.parametrize("name", SINGLE_SCAN_JOBS)
def test_reports_use_single_pruned_scan_and_parallel_jvm_operators(
    spark, awkward_dir, name
):
    plan = get_query_plan(discover_jobs()[name](spark, str(awkward_dir)))
    (trip_columns,) = [
        columns for columns in get_scanned_columns(plan) if "source_file" in columns
    ]
    assert len(trip_columns) <= 8
    assert re.search(r"PushedFilters: .*StringStartsWith\(source_file", plan)
    assert not re.search(r"Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_loading_and_curating_need_no_shuffle(landing):
    write_landing_file(landing, "2023-01", make_trips_with_amounts(1))
    write_landing_file(
        landing,
        "2023-02",
        make_trips_with_amounts(1),
        {**TAXI.types, "vendorid": "int"},
    )
    plan = get_query_plan(TAXI.silver.curate(build_bronze_rows(TAXI, landing.scan())))
    assert "Exchange" not in plan
    assert [len(columns) for columns in get_scanned_columns(plan)] == [5, 5]
    assert "IsNotNull(total_amount)" in plan


def test_period_filter_prunes_landing_files(landing):
    write_landing_file(landing, "2023-01", make_trips_with_amounts(1))
    pruned_file = write_landing_file(landing, "2023-02", make_trips_with_amounts(2))
    bronze_df = build_bronze_rows(TAXI, landing.scan())
    pruned_file.write_text("made up for the test: reading this would fail")
    assert bronze_df.filter(in_periods([Period(2023, 1)])).count() == 1


def test_month_and_period_filters_prune_partitions(lake, landing):
    write_landing_file(landing, "2023-05", make_trips_with_amounts(1))
    views = run_lake(TAXI, landing.path, lake.namespace, loaded_at=T1)
    assert re.search(
        r"PartitionFilters: .*\(month#\d+ = 5\)", get_query_plan(views[PASSENGERS_VIEW])
    )
    single_period_plan = get_query_plan(lake.bronze.read([Period(2023, 5)]))
    assert re.search(
        rf"PartitionFilters: .*{Period(2023, 5).index}", single_period_plan
    )


def test_business_metrics_are_sorted_in_reporting_order(spark):
    hours_by_period = {
        "2023-05": [23, 23, 23, 0, 12, 12],
        "2022-11": [19],
        "2023-02": [13],
    }
    trips_by_period = {
        period: [
            make_trip(f"2023-01-01 {hour:02d}:00") for hour in hours_by_period[period]
        ]
        for period in hours_by_period
    }
    trips_df = make_trips_df(spark, trips_by_period)
    assert [
        row.des_mes for row in business.mean_amount_by_month(trips_df).collect()
    ] == [2, 5, 11]
    by_hour = business.mean_passengers_by_hour(trips_df).collect()
    assert [row.num_horas for row in by_hour] == [0, 12, 23]
    by_daypart = business.demand_by_daypart(trips_df).collect()
    assert [row.des_periodo for row in by_daypart] == ["Noite", "Tarde", "Madrugada"]
