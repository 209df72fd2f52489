import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from tests.support import local_path, get_file_mtimes, collect_sorted_rows
from tierwell import LakeError, Period
from tierwell.errors import InvalidArgumentError
from tierwell.periods import parse_periods
from tierwell.plans import upkeep
from tierwell.session import create_metadata_df
from tierwell.tables.table import PeriodTable

PERIODS = parse_periods(["2021-03", "2022-05", "2022-06", "2023-05"])


@pytest.fixture
def table(spark, namespace):
    rows = [
        (value, period.year, period.month)
        for period in PERIODS
        for value in ("a", "a", None)
    ]
    table = PeriodTable(namespace, "events")
    table.replace_all(
        create_metadata_df(spark, rows, "value string, year int, month int").coalesce(1)
    )
    return table


@pytest.fixture
def archive(namespace):
    return PeriodTable(namespace, "archive")


@pytest.mark.parametrize("files", [1, 30])
def test_compaction_limits_file_size_for_identical_rows_and_skips_other_periods(
    spark, table, files
):
    range_df = spark.range(0, 2500, numPartitions=files)
    table.append(range_df.selectExpr("'same' AS value", "2024 AS year", "1 AS month"))
    rows = collect_sorted_rows(table.read())
    mtimes_before = get_file_mtimes(table, "year=2022")
    assert upkeep.compact(table, max_file_rows=1000) == [Period(2024, 1)]
    layout = upkeep.file_layout(table).filter("year = 2024").first()
    assert layout.files == len(get_file_mtimes(table, "year=2024")) <= 5
    assert layout.largest_file_rows <= 1000
    assert (collect_sorted_rows(table.read()), get_file_mtimes(table, "year=2022")) == (
        rows,
        mtimes_before,
    )
    assert upkeep.compact(table, max_file_rows=1000) == []


def test_retention_uses_calendar_months_and_is_reversible(table, archive):
    rows = collect_sorted_rows(table.read())
    assert upkeep.archive_old_periods(table, archive) == PERIODS[:2]
    assert (archive.periods(), table.periods()) == (PERIODS[:2], PERIODS[2:])
    assert upkeep.archive_old_periods(table, archive) == []
    assert upkeep.move_periods(archive, table, PERIODS) == PERIODS[:2]
    assert (collect_sorted_rows(table.read()), archive.read().count()) == (rows, 0)


def test_archive_can_be_restored_after_schema_evolution(table, archive):
    upkeep.archive_old_periods(table, archive)
    table.replace_all(table.read().withColumn("more", lit(1)))
    upkeep.move_periods(archive, table, ["2021-03"])
    assert collect_sorted_rows(table.read(PERIODS[:1]).select("more")) == [(None,)] * 3


def test_archiving_keeps_source_rows_unless_copy_is_complete(
    table, archive, monkeypatch
):
    def write_partial_copy(df, periods, widen):
        PeriodTable.replace_periods(archive, df.filter("value IS NULL"), periods, widen)

    monkeypatch.setattr(archive, "replace_periods", write_partial_copy)
    with pytest.raises(LakeError, match="incomplete"):
        upkeep.archive_old_periods(table, archive)
    with pytest.raises(InvalidArgumentError, match="onto itself"):
        upkeep.archive_old_periods(table, table)
    assert table.read().count() == 12


def test_export_deduplicates_periods_and_does_not_overwrite(table, tmp_path):
    exported_df = upkeep.export_periods(
        table, ["2022-05", "2030-01", "2022-05"], tmp_path / "out"
    )
    assert collect_sorted_rows(exported_df) == collect_sorted_rows(
        table.read([Period(2022, 5)])
    )
    with pytest.raises(AnalysisException, match="already exists"):
        upkeep.export_periods(table, ["2023-05"], tmp_path / "out")
    assert upkeep.export_periods(table, ["2030-01"], tmp_path / "empty").isEmpty()


def test_next_run_completes_rewrite_interrupted_during_file_swap(table, monkeypatch):
    def delete_old_files_and_fail(*_):
        for file in get_file_mtimes(table, "year=2022"):
            file.unlink()
        raise ConnectionError("made up for the test")

    rows = collect_sorted_rows(table.read())
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(table, "_write", delete_old_files_and_fail)
        upkeep.compact(table, max_file_rows=2)
    upkeep.compact(table, max_file_rows=2)
    assert collect_sorted_rows(table.read()) == rows
    assert not list(local_path(f"{table.location}_rewrites").glob("*/pending"))
