"""Parquet tables in the catalog and their supported write operations.

On plain Parquet, ``saveAsTable`` in overwrite mode drops the table before it writes and
ignores ``replaceWhere``. Period tables use Spark's dynamic partition overwrite instead: tasks
write to a staging directory and partitions are swapped only after every task has succeeded. A
job that fails before then leaves the table unchanged.

The swap is not atomic across partitions, and a table supports only one writer at a time. See
``tierwell.plans.overlapping`` for overlapping loads.
"""

from __future__ import annotations

import json
import re
import secrets
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import col, collect_set, format_string, raise_error, when
from pyspark.sql.types import StructField, StructType

from tierwell.errors import BAD_VALUE_PREFIX, InvalidArgumentError, naming_data_faults
from tierwell.functions.names import sql_string_literal
from tierwell.periods import (
    PERIOD_COLUMNS,
    Period,
    in_periods,
    period_index,
    collect_periods,
)
from tierwell.session import unsorted_writes
from tierwell.sources.filesystem import StoragePath
from tierwell.tables.namespace import Namespace
from tierwell.tables.notes import compute_fingerprint
from tierwell.tables.scratch import scratch_folder, materialize

_PARTITION_PATH_PATTERN = re.compile(r"/year=(-?[0-9]+)/month=([0-9]+)/[^/]+$")


def cluster_by_period(df: DataFrame) -> DataFrame:
    """Rebalance rows by period before a write, to avoid one small file per task and period.

    Adaptive query execution splits a large period across tasks. Rows read directly from
    monthly files are already clustered and should be written without this shuffle.
    """
    return df.hint("rebalance", *PERIOD_COLUMNS)


def _columns_ddl(fields: Iterable[StructField]) -> str:
    return StructType(list(fields)).toNullable().toDDL()


class Table:
    """An unpartitioned table, for small results and logs."""

    partition_columns: tuple[str, ...] = ()

    def __init__(self, namespace: Namespace, name: str) -> None:
        self.spark = namespace.spark
        self.namespace = namespace
        self.name = name
        self.identifier = namespace.qualified(name)

    @property
    def location(self) -> str:
        return f"{self.namespace.location}/{self.name}"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog or on storage.

        A session without a metastore starts with an empty catalog, so this re-registers the
        table if an earlier session left data files at its location.
        """
        if self._declared():
            return True
        data_file_glob = (
            "".join(f"{name}=*/" for name in self.partition_columns) + "part-*"
        )
        if not StoragePath(self.spark, self.location).holds(data_file_glob):
            return False
        self._adopt(self.spark.read.option("mergeSchema", True).parquet(self.location))
        return True

    def read(self) -> DataFrame:
        if not self.exists():
            raise InvalidArgumentError(f"table {self.identifier} does not exist")
        if self.is_streamed():
            self.refresh()
        return self.spark.table(self.identifier)

    def is_streamed(self) -> bool:
        """Return whether Spark's streaming file sink writes this table."""
        return StoragePath(self.spark, f"{self.location}/_spark_metadata").exists()

    def types(self) -> dict[str, str] | None:
        """Return each column's data type, or ``None`` if the table does not exist."""
        return dict(self.spark.table(self.identifier).dtypes) if self.exists() else None

    def has_columns_of(self, df: DataFrame) -> bool:
        """Return whether the table exists with ``df``'s column names and types, in any order."""
        return self.types() == dict(df.dtypes)

    def create(self, schema: StructType) -> None:
        """Create the table if it does not exist."""
        if not self.exists():
            self._declare(schema)

    def refresh(self) -> None:
        """Invalidate the table's cached file listing."""
        self.spark.catalog.refreshTable(self.identifier)

    def append(self, df: DataFrame) -> None:
        self._save(df, "append")

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the table. Existing rows are kept until ``df`` is staged in scratch space."""
        with scratch_folder(self.spark) as scratch_dir:
            self._save(materialize(df, scratch_dir / "rows"), "overwrite")

    def _declare(self, schema: StructType) -> None:
        StoragePath(self.spark, self.location).make_folder()
        partition_cols = ", ".join(self.partition_columns)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({_columns_ddl(schema)}) USING parquet "
            + (f"PARTITIONED BY ({partition_cols}) " if partition_cols else "")
            + f"LOCATION {sql_string_literal(self.location)}"
        )

    def _save(self, df: DataFrame, mode: str) -> None:
        self._check_writable(df)
        self._writer(df, mode).parquet(self.location)
        self._declare(df.schema)
        self.refresh()

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        # With the default attempt ID, an append would also commit completed task output that a
        # killed job left in the temporary directory, duplicating those rows.
        attempt_id = secrets.randbelow(2**31 - 1) + 1
        return df.write.mode(mode).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )

    def _declared(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    def _adopt(self, existing_df: DataFrame) -> None:
        self._declare(existing_df.schema)

    def _is_view(self) -> bool:
        return self.spark.catalog.getTable(self.identifier).tableType == "VIEW"

    def _is_foreign(self) -> bool:
        """Return whether the table has an unexpected type, format, partitioning or location."""
        (metadata_json,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.identifier} AS JSON"
        ).first()
        metadata = json.loads(metadata_json)
        return (
            metadata["type"] != "EXTERNAL"
            or metadata.get("provider") != "parquet"
            or tuple(metadata.get("partition_columns", ())) != self.partition_columns
            or str(StoragePath(self.spark, metadata["location"])) != self.location
        )

    def _refuse_if_streamed(self) -> None:
        if self.is_streamed():
            raise InvalidArgumentError(
                f"{self.identifier} is written by a stream and takes no other writes"
            )

    def _check_writable(self, df: DataFrame, widen: bool = False) -> None:
        if not self.exists():
            return
        self._refuse_if_streamed()
        if self._is_foreign():
            raise InvalidArgumentError(
                f"{self.identifier} is not a Parquet table at {self.location}"
            )
        table_dtypes = set(self.spark.table(self.identifier).dtypes)
        input_dtypes = set(df.dtypes)
        if schema_diff := (
            table_dtypes - input_dtypes if widen else table_dtypes ^ input_dtypes
        ):
            raise InvalidArgumentError(
                f"the rows and {self.identifier} differ in {sorted(schema_diff)}"
            )


class SectionedTable(Table):
    """A small table, partitioned by one string column, that is overwritten while in use."""

    def __init__(self, namespace: Namespace, name: str, partition_col: str) -> None:
        super().__init__(namespace, name)
        self.partition_columns = (partition_col,)

    def replace_sections(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``. A failed write leaves the table unchanged."""
        self._check_writable(df)
        writer = self._writer(df, "overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.location)
        self._declare(df.schema)

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        return super()._writer(df, mode).partitionBy(*self.partition_columns)

    def _declare(self, schema: StructType) -> None:
        super()._declare(schema)
        self.spark.sql(f"REPAIR TABLE {self.identifier} SYNC PARTITIONS")


class PeriodTable(Table):
    """A table partitioned by ``year`` and ``month``: ints, or zero-padded strings if ``padded``."""

    partition_columns = PERIOD_COLUMNS

    def __init__(self, namespace: Namespace, name: str, padded: bool = False) -> None:
        super().__init__(namespace, name)
        self.padded = padded
        self._period_type = "string" if padded else "int"

    def read(self, periods: Iterable[Period] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for ``periods``."""
        df = super().read()
        return df if periods is None else df.filter(in_periods(periods))

    def periods(self) -> list[Period]:
        """List non-empty periods from the catalog, or from the data for views and stream sinks."""
        if not self.exists():
            return []
        if self.is_streamed() or self._is_view():
            return collect_periods(self.read())
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
        return sorted(
            Period(*(int(part.split("=")[1]) for part in name.split("/")))
            for (name,) in partitions
        )

    def marks(self) -> dict[Period, str]:
        """Return a change-detection fingerprint for each non-empty period, without reading rows.

        Spark gives every output file a unique name, so hashing a period's file names is enough.
        A view has no files of its own and gets new random fingerprints on every call.
        """
        if not self.exists():
            return {}
        if self._is_view():
            return {period: secrets.token_hex() for period in self.periods()}
        self.refresh()
        files_by_period = defaultdict(list)
        for match in map(_PARTITION_PATH_PATTERN.search, self.read().inputFiles()):
            files_by_period[Period(*map(int, match.groups()))].append(match.group())
        return {
            period: compute_fingerprint(sorted(paths))
            for period, paths in files_by_period.items()
        }

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, without modifying existing files."""
        self.finish_rewrite()
        self._check_writable(df)
        self._register(df.schema, self._write(df, "append"))

    def replace_periods(
        self,
        df: DataFrame,
        periods: Sequence[Period],
        widen: bool = False,
        max_file_rows: int | None = None,
    ) -> None:
        """Overwrite the given periods with ``df``, leaving all other partitions untouched.

        A listed period with no rows is cleared. A row from any other period fails the write.
        With ``widen``, new columns are added to the catalog schema and read as null in older files.
        """
        self.finish_rewrite()
        self._swap(df, periods, widen, max_file_rows)

    def rewrite_periods(
        self,
        periods: Sequence[Period],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_file_rows: int | None = None,
    ) -> None:
        """Rewrite periods by applying ``transform`` to their rows; ``arrange`` sets the layout.

        These periods cannot be reloaded from a source, so the new rows are staged alongside the
        table and kept until the overwrite completes. If it is interrupted, the next write to the
        table completes it.
        """
        self.finish_rewrite()
        df = transform(self.read(periods))
        self._check_writable(df)
        with self._rewrites().temporary_folder(keep_on_error=True) as staging_dir:
            with naming_data_faults():
                df = materialize(df, staging_dir / "rows")
            (staging_dir / "periods").write_text(
                json.dumps([period.index for period in periods])
            )
            (staging_dir / "periods").move_to(staging_dir / "pending")
            self._swap(arrange(df), periods, max_file_rows=max_file_rows)
            (staging_dir / "pending").move_to(staging_dir / "done")

    def finish_rewrite(self) -> None:
        """Complete any ``rewrite_periods`` call that was interrupted during its overwrite."""
        rewrites_dir = self._rewrites()
        for staging_dir in (rewrites_dir / name for name in rewrites_dir.entries()):
            if (pending_marker := staging_dir / "pending").exists():
                periods = [
                    Period.from_index(index)
                    for index in json.loads(pending_marker.read_text())
                ]
                self._swap(self.spark.read.parquet(f"{staging_dir}/rows"), periods)
                pending_marker.move_to(staging_dir / "done")

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema with those of ``df``.

        An existing table with an incompatible storage layout is dropped before the write.
        """
        if self._declared() and self._is_foreign():
            self.namespace.drop(self.name)
        self._refuse_if_streamed()
        self.finish_rewrite()
        existing_periods = set(self.periods())
        written_periods = self._write(df, "overwrite")
        self._clear(existing_periods - written_periods)
        if self._declared() and not self.has_columns_of(df):
            self.namespace.drop(self.name)
        self._register(df.schema, written_periods)

    def drop_periods(self, periods: Iterable[Period]) -> None:
        """Delete all rows in the given periods."""
        self.finish_rewrite()
        self._clear(set(periods))

    def drop(self) -> None:
        """Drop the table and delete its data, if it exists."""
        self.drop_periods(self.periods())
        self.namespace.drop(self.name)

    def recover(self, periods: Iterable[Period]) -> None:
        """Register partitions that a failed job committed to storage but not to the catalog."""
        self.finish_rewrite()
        table_dir = StoragePath(self.spark, self.location)
        unregistered = set(periods).difference(self.periods())
        glob_template = "year={}/month={}/part-*"
        if committed := [
            p
            for p in unregistered
            if table_dir.holds(glob_template.format(*self._values(p)))
        ]:
            self._register(self.read().schema, committed)

    def _rewrites(self) -> StoragePath:
        return StoragePath(self.spark, f"{self.location}_rewrites")

    def _swap(
        self,
        df: DataFrame,
        periods: Sequence[Period],
        widen: bool = False,
        max_file_rows: int | None = None,
    ) -> None:
        self._check_writable(df, widen)
        written_periods = self._write(
            df, "overwrite", in_periods(periods), max_file_rows
        )
        self._register(df.schema, written_periods)
        if widen:
            self._add_columns(df.schema)
        self._clear(set(periods) - written_periods)

    def _clear(self, periods: set[Period]) -> None:
        if not periods:
            return
        self._refuse_if_streamed()
        for period in sorted(periods.intersection(self.periods())):
            # Dropping a partition of an external table keeps its files, so empty it first.
            nulls = ", ".join("NULL" for _ in self.read().drop(*PERIOD_COLUMNS).columns)
            partition_spec = self._partition(period)
            self.spark.sql(
                f"INSERT OVERWRITE {self.identifier} {partition_spec} SELECT {nulls} LIMIT 0"
            )
            self.spark.sql(
                f"ALTER TABLE {self.identifier} DROP IF EXISTS {partition_spec}"
            )

    def _add_columns(self, schema: StructType) -> None:
        existing_cols = self.read().columns
        if new_fields := [field for field in schema if field.name not in existing_cols]:
            self.spark.sql(
                f"ALTER TABLE {self.identifier} ADD COLUMNS ({_columns_ddl(new_fields)})"
            )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        is_valid_period: Column | None = None,
        max_file_rows: int | None = None,
    ) -> set[Period]:
        """Validate each row's period and write in a single pass. Return the periods written."""
        if any(
            dict(df.dtypes).get(name) != self._period_type for name in PERIOD_COLUMNS
        ):
            raise InvalidArgumentError(
                f"{self.identifier} needs year and month of type {self._period_type}"
            )
        if is_valid_period is None:
            is_valid_period = col("year").isNotNull() & col("month").isNotNull()
        error_message = format_string(
            f"{BAD_VALUE_PREFIX} year or month: period %s-%s is not being written.",
            *PERIOD_COLUMNS,
        )
        year = when(is_valid_period, col("year")).otherwise(raise_error(error_message))
        observation = Observation()
        periods_metric = collect_set(period_index()).alias("all")
        writer = self._writer(
            df.withColumn("year", year).observe(observation, periods_metric), mode
        )
        writer = writer.partitionBy(*PERIOD_COLUMNS).option(
            "partitionOverwriteMode", "dynamic"
        )
        if max_file_rows:
            writer = writer.option("maxRecordsPerFile", max_file_rows)
        with naming_data_faults(), unsorted_writes(df.sparkSession):
            writer.parquet(self.location)
        return {Period.from_index(index) for index in observation.get["all"]}

    def _register(self, schema: StructType, periods: Iterable[Period]) -> None:
        self._declare(schema)
        if partition_specs := " ".join(self._partition(period) for period in periods):
            self.spark.sql(
                f"ALTER TABLE {self.identifier} ADD IF NOT EXISTS {partition_specs}"
            )
        self.refresh()

    def _adopt(self, existing_df: DataFrame) -> None:
        period_casts = {
            name: col(name).cast(self._period_type) for name in PERIOD_COLUMNS
        }
        self._register(
            existing_df.withColumns(period_casts).schema, collect_periods(existing_df)
        )

    def _partition(self, period: Period) -> str:
        return "PARTITION (year = '{}', month = '{}')".format(*self._values(period))

    def _values(self, period: Period) -> tuple[str, str]:
        if self.padded:
            return f"{period.year:04d}", f"{period.month:02d}"
        return str(period.year), str(period.month)
