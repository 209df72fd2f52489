import shutil
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_date, upper

from tests.support import local_path, get_file_mtimes, collect_sorted_rows
from tierwell import Namespace, Period
from tierwell.errors import InvalidArgumentError, InvalidValueError
from tierwell.plans.merging import append_batch, append_unseen
from tierwell.session import create_metadata_df, settings
from tierwell.tables import scratch
from tierwell.tables.table import PeriodTable, SectionedTable, Table

JANUARY, FEBRUARY, MARCH = (Period(2023, month) for month in (1, 2, 3))


def make_monthly_rows(spark, **month_by_value):
    """Build a DataFrame with one 2023 row per ``value=month`` keyword argument."""
    rows = [
        (value, "2023", month and f"{month:02d}")
        for value, month in month_by_value.items()
    ]
    return create_metadata_df(spark, rows, "value string, year string, month string")


def values(table):
    return "".join(sorted(row.value for row in table.read().collect()))


@pytest.fixture
def table(spark, namespace):
    table = PeriodTable(namespace, "events", padded=True)
    table.replace_all(make_monthly_rows(spark, a=1, b=2))
    return table


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_replace_periods_leaves_other_partitions_unchanged(spark, table, session_mode):
    february_mtimes = get_file_mtimes(table, "year=2023/month=02")
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}):
        table.replace_periods(make_monthly_rows(spark, c=3), [JANUARY, MARCH])
    assert (values(table), table.periods()) == ("bc", [FEBRUARY, MARCH])
    assert get_file_mtimes(table, "year=2023/month=02") == february_mtimes
    assert not get_file_mtimes(table, "year=2023/month=01")


@pytest.mark.parametrize("month", [2, None])
def test_row_outside_target_periods_aborts_write(spark, table, month):
    mtimes_before = get_file_mtimes(table)
    with pytest.raises(InvalidValueError, match="is not being written"):
        table.replace_periods(make_monthly_rows(spark, c=1, d=month), [JANUARY])
    assert (values(table), get_file_mtimes(table, "year=2023")) == ("ab", mtimes_before)


def test_replace_sections_preserves_rows_until_write_succeeds(spark, namespace):
    table = SectionedTable(namespace, "live", "value")
    table.replace_sections(make_monthly_rows(spark, a=1, b=2))
    failing_df = scratch.materialize(make_monthly_rows(spark, a=3)).filter(
        "assert_true(value > 'a') IS NULL"
    )
    with pytest.raises(Exception, match="is not true"):
        table.replace_sections(failing_df)
    assert collect_sorted_rows(table.read().select("value", "month")) == [
        ("a", "01"),
        ("b", "02"),
    ]
    table.replace_sections(make_monthly_rows(spark, a=3, c=3))
    for _ in ("in this catalog", "in an empty one"):
        assert dict(table.read().select("value", "month").collect()) == dict(
            a="03", b="02", c="03"
        )
        namespace.drop(table.name)


def test_table_can_be_overwritten_from_its_own_rows(table):
    table.replace_periods(
        table.read([JANUARY]).withColumn("value", upper("value")), [JANUARY]
    )
    assert values(table) == "Ab"


def test_writes_match_columns_by_name_and_reject_schema_mismatch(spark, table):
    table.append(make_monthly_rows(spark, c=1).select("month", "value", "year"))
    assert values(table) == "abc"
    with pytest.raises(InvalidArgumentError, match="more"):
        table.append(make_monthly_rows(spark, d=1).withColumn("more", lit(1)))
    with pytest.raises(InvalidArgumentError, match="value"):
        table.replace_periods(
            table.read().withColumn("value", lit(1)), [JANUARY], widen=True
        )


def test_replace_all_allows_schema_change(spark, table):
    table.replace_all(make_monthly_rows(spark, c=3).withColumn("value", lit(1.5)))
    assert collect_sorted_rows(table.read()) == [(1.5, "2023", "03")]
    table.replace_all(make_monthly_rows(spark))
    assert (values(table), table.periods(), get_file_mtimes(table)) == ("", [], {})


def test_externally_created_table_only_allows_full_overwrite(spark, namespace):
    table = PeriodTable(namespace, "events", padded=True)
    namespace.create()
    spark.range(3).write.saveAsTable(table.identifier)
    with pytest.raises(InvalidArgumentError, match="not a Parquet table at"):
        table.append(make_monthly_rows(spark, a=1))
    table.replace_all(make_monthly_rows(spark, a=1))
    assert values(table) == "a"


def test_stored_tables_are_reregistered_in_empty_catalog(spark, table):
    widened_df = make_monthly_rows(spark, c=3).withColumn("more", lit(1))
    table.replace_periods(widened_df, [JANUARY, MARCH], widen=True)
    log = Table(table.namespace, "log")
    log.append(spark.range(2))
    before = table.read().dtypes, collect_sorted_rows(table.read())
    for name in table.namespace.objects():
        table.namespace.drop(name)
    assert (table.read().dtypes, collect_sorted_rows(table.read())) == before
    assert (table.periods(), log.read().count()) == ([FEBRUARY, MARCH], 2)


def test_append_ignores_uncommitted_files_from_killed_job(spark, table):
    table_dir = local_path(table.location)
    task_output_dir = table_dir / "_temporary/0/task_202301010000_0001_m_000000"
    shutil.copytree(table_dir / "year=2023", task_output_dir / "year=2023")
    table.append(make_monthly_rows(spark, c=1))
    assert values(table) == "abc"


@pytest.mark.parametrize(
    "append",
    [append_unseen, lambda table, df: append_batch(table, df, 7, [JANUARY, MARCH])],
    ids=["unseen rows", "numbered batch"],
)
def test_append_is_idempotent_when_partition_is_missing_from_catalog(
    spark, namespace, append
):
    table = PeriodTable(namespace, "events", padded=True)
    day = make_date(col("year").cast("int"), col("month").cast("int"), lit(1))
    df = make_monthly_rows(spark, a=1, c=3).withColumn("day", day)
    append(table, df)
    spark.sql(
        f"ALTER TABLE {table.identifier} DROP PARTITION (year = '2023', month = '03')"
    )
    append(table, df)
    assert values(table) == "ac"


def test_drop_is_permanent_and_idempotent(table):
    for _ in range(2):
        table.drop()
        assert not table.exists()


def test_namespace_lists_reads_and_drops_objects(spark, table):
    namespace = table.namespace
    spark.range(1).createOrReplaceTempView("not_part_of_the_lake")
    for columns in ("*", "value"):
        namespace.publish_view(
            "first", f"SELECT {columns} FROM {table.identifier} WHERE month = 1"
        )
    assert collect_sorted_rows(namespace.inventory()) == [
        ("events", "table", 3, 2),
        ("first", "view", 1, 1),
    ]
    namespace.drop("first")
    namespace.drop("never_there")
    assert namespace.objects() == {"events": "table"}


def test_namespace_rejects_conflicting_location(spark, table, tmp_path):
    with pytest.raises(InvalidArgumentError, match="already exists"):
        PeriodTable(
            Namespace(spark, table.namespace.name, tmp_path / "other"), "more"
        ).exists()


def test_supports_catalog_qualified_names_and_special_characters_in_paths(
    spark, namespace, tmp_path
):
    qualified_namespace = Namespace(
        spark, f"spark_catalog.{namespace.name}", tmp_path / "o'clock é 100%"
    )
    table = PeriodTable(qualified_namespace, "events", padded=True)
    table.append(make_monthly_rows(spark, a=1, b=2))
    table.replace_periods(make_monthly_rows(spark, c=3), [JANUARY, MARCH])
    assert (values(table), qualified_namespace.objects()) == ("bc", {"events": "table"})
    assert len(get_file_mtimes(table)) == 2


def test_scratch_data_is_written_to_checkpoint_dir_and_cleaned_up(spark):
    checkpoint_dir = local_path(spark.conf.get(scratch.CHECKPOINT_DIR_SETTING))
    with scratch.scratch_folder(spark) as scratch_dir:
        df, total = scratch.materialize_with_metric(
            spark.range(4), F.sum("id"), scratch_dir / "rows"
        )
        assert (df.count(), total) == (4, 6)
        assert local_path(scratch_dir).parent == checkpoint_dir
    assert checkpoint_dir.exists() and not local_path(scratch_dir).exists()


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(InvalidArgumentError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_checkpoint_dir(cluster_session)
