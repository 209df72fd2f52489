"""A landing folder with one Parquet file, or one folder of part files, per month."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index, when
from pyspark.sql.types import StructType

from tierwell.errors import MissingFileError, UnreadableFileError, naming_data_faults
from tierwell.periods import FileNaming, Period
from tierwell.session import run_in_parallel
from tierwell.sources.filesystem import StoragePath
from tierwell.sources.monthly import Layout
from tierwell.tables.notes import compute_fingerprint


class MonthlyFile(NamedTuple):
    """A monthly file, or a group of its part files with the same schema, named after the first."""

    period: Period
    name: str
    schema: StructType
    paths: list[str]


class LandingFolder:
    """Finds monthly files by name and ignores everything else in the folder."""

    def __init__(self, spark: SparkSession, path: object, naming: FileNaming) -> None:
        self.spark = spark
        self.path = StoragePath(spark, path)
        self.naming = naming

    def periods(self) -> list[Period]:
        return sorted(filter(None, map(self.naming.period_of, self.path.entries())))

    def delivery(self, number: int) -> LandingFolder:
        """Return the subfolder for a numbered delivery; see ``stream``."""
        return LandingFolder(self.spark, self.path / f"delivery={number}", self.naming)

    def marks(self, periods: Sequence[Period] | None = None) -> dict[Period, str]:
        """Fingerprint each existing file from its parts' sizes and modification times."""
        return {
            period: compute_fingerprint(
                list((self.path / self.naming.name_of(period)).parts().values())
            )
            for period in self.periods()
            if periods is None or period in periods
        }

    def files(self, periods: Sequence[Period] | None = None) -> list[MonthlyFile]:
        """Return the files for ``periods`` (default: all), each with the schema from its footer."""
        available = self.periods()
        requested = available if periods is None else periods
        missing_files = [
            self.naming.name_of(period)
            for period in requested
            if period not in available
        ]
        if missing_files:
            raise MissingFileError(
                f"{', '.join(missing_files)} not found in {self.path}"
            )
        files_per_period = run_in_parallel(
            self.spark, *(partial(self._open, period) for period in requested)
        )
        return [file for files in files_per_period for file in files]

    def scan(self, periods: Sequence[Period] | None = None) -> list[Layout]:
        """Plan one scan per distinct schema.

        A Parquet scan cannot read a column as a double from one file and an integer from another,
        so files are grouped by schema. The query plan grows with the number of schemas, not months.
        """
        files_by_schema: dict[str, list[MonthlyFile]] = defaultdict(list)
        for file in self.files(periods):
            files_by_schema[file.schema.json()].append(file)
        if not files_by_schema:
            raise MissingFileError(f"{self.path} holds no file named {self.naming}")
        return [self._layout(files) for files in files_by_schema.values()]

    def stream(
        self,
        schema: StructType,
        max_batch_bytes: int | None = None,
        by_delivery: bool = False,
    ) -> DataFrame:
        """Stream incoming monthly files with the given schema, adding ``year`` and ``month``.

        A stream never reads a path twice, so it misses overwritten files. If months can be
        redelivered, put each delivery in a ``delivery=N`` subfolder and set ``by_delivery``,
        which adds that number as the ``delivery`` column.
        """
        reader = self.spark.readStream.schema(schema)
        # The default maxFileAge would skip files that are moved in with an old modification time.
        reader = reader.option("maxFileAge", "36500d")
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        if not by_delivery:
            return self._with_period(reader.parquet(f"{self.path}/{self.naming.glob}"))
        df = self._with_period(
            reader.parquet(f"{self.path}/delivery=*/{self.naming.glob}")
        )
        path_suffix = substring_index("_metadata.file_path", "/delivery=", -1)
        return df.withColumn(
            "delivery", substring_index(path_suffix, "/", 1).cast("int")
        )

    def add_empty_file(self, period: Period, schema: StructType) -> None:
        """Write a valid file with no rows. Loading it clears its period."""
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        empty_df = self.spark.range(0).select(*null_columns)
        empty_df.write.parquet(f"{self.path}/{self.naming.name_of(period)}")

    def _open(self, period: Period) -> list[MonthlyFile]:
        """Group part files by footer schema, since Spark would fill missing columns with nulls."""
        name = self.naming.name_of(period)
        file_path = self.path / name
        parts_by_schema = defaultdict(list)
        parts = file_path.parts()
        try:
            with naming_data_faults():
                for part in parts if len(parts) > 1 else ():
                    parts_by_schema[(file_path / part).parquet_schema()].append(
                        f"{name}/{part}"
                    )
                groups = (
                    parts_by_schema.values() if len(parts_by_schema) > 1 else [[name]]
                )
                return [self._described(period, names) for names in groups]
        except (AnalysisException, Py4JJavaError) as exc:
            raise UnreadableFileError(
                f"{name} cannot be read as Parquet: {exc}"
            ) from exc

    def _described(self, period: Period, names: Sequence[str]) -> MonthlyFile:
        paths = [f"{self.path}/{name}" for name in names]
        return MonthlyFile(
            period, names[0], self.spark.read.parquet(paths[0]).schema, paths
        )

    def _layout(self, files: Sequence[MonthlyFile]) -> Layout:
        reader = self.spark.read.schema(files[0].schema)
        df = reader.parquet(*(path for file in files for path in file.paths))
        return Layout(", ".join(file.name for file in files), self._with_period(df))

    def _with_period(self, df: DataFrame) -> DataFrame:
        """Add period columns parsed from the file name, or from the folder name for part files."""
        file_name = col("_metadata.file_name")
        part_path = substring_index("_metadata.file_path", "/", -2)
        name = when(self.naming.matches(file_name), file_name).otherwise(part_path)
        return df.withColumns(self.naming.period_columns(name))
