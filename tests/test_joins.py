"""Test that joins stay correct and partitions stay balanced when one key has half the rows."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows, get_query_plan, run_sql, collect_sorted_rows
from tierwell.jobs.catalog import discover_jobs
from tierwell.jobs.definitions import load_sql_definitions
from tierwell.operators import joins
from tierwell.session import create_metadata_df, settings


@pytest.fixture(autouse=True)
def no_help_from_spark(spark):
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 16,
    }
    with settings(spark, shuffle_join_conf):
        yield


def make_skewed_df(spark, hot_key):
    return spark.range(0, 60_000, numPartitions=30).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key"
    )


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("hot_key_is_known", [False, True])
def test_anti_join_spreads_hot_null_key_across_partitions(spark, hot_key_is_known):
    known_keys_df = create_metadata_df(
        spark, [(1,), (1,), (-5,)] + [(None,)] * hot_key_is_known, "key bigint"
    )
    skewed_df = make_skewed_df(spark, "NULL")
    sizes = get_partition_sizes(
        joins.null_safe_anti_join(
            skewed_df, known_keys_df, ["key"], spark_partition_id()
        )
    )
    assert sum(sizes) == (29_999 if hot_key_is_known else 59_999)
    assert max(sizes) < 10_000


@pytest.mark.parametrize(
    ("name", "is_broadcast"), [("short", True), ("long" * 300, False)]
)
@pytest.mark.parametrize("join", [joins.join_lookup, joins.join_computed])
def test_lookup_is_broadcast_or_salted_based_on_byte_size(
    spark, monkeypatch, join, name, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    lookup_df = create_metadata_df(
        spark, [(0, "hot"), (1, name), (2, None)], "key int, name string"
    )
    joined_df = join(make_skewed_df(spark, 0), lookup_df, ["key"], "left")
    assert ("Broadcast" in get_query_plan(joined_df)) == is_broadcast
    assert collect_sorted_rows(joined_df.groupBy("name").count()) == [
        ("hot", 30_000),
        (name, 1),
        (None, 29_999),
    ]
    assert max(get_partition_sizes(joined_df)) < 10_000


@pytest.mark.parametrize("job", ["gold_trip_mart", "route_amount_outliers"])
def test_jobs_match_reference_sql_with_broadcast_disabled(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_SPLITS", 8)
    actual = discover_jobs()[job](spark, str(awkward_dir)).toArrow()
    assert_same_rows(actual, run_sql(load_sql_definitions()[job], awkward_dir))
