"""Extracts: multiple source files combined into one table, with the file name on each row."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, regexp_count, when
from pyspark.sql.types import StructType

from tierwell.periods import FileNaming, Period, collect_periods
from tierwell.session import unsorted_writes
from tierwell.sources.landing import LandingFolder
from tierwell.sources.monthly import Layout

FILE_COLUMN = "source_file"

log = logging.getLogger(__name__)

_MAX_FILENAME_BYTES = 255
# Characters that Spark percent-encodes (three bytes each) in partition folder names.
_ESCAPED_CHARS_PATTERN = r"""["#%'*=?\[\]^{]"""


def _is_valid_filename(name: Column) -> Column:
    """Check that the name is valid on any file system for a file directly in the landing folder."""
    encoded_length = (
        length(name)
        + 2 * regexp_count(name, lit(_ESCAPED_CHARS_PATTERN))
        + len(FILE_COLUMN)
        + 1
    )
    is_unsafe = name.rlike(r"[^ -~]|[/\\:]|\A[.]*\z")
    return (~is_unsafe & (encoded_length <= _MAX_FILENAME_BYTES)).eqNullSafe(True)


@dataclass(frozen=True)
class Extract:
    """A source that can be loaded directly or unpacked into a landing folder."""

    rows: DataFrame
    naming: FileNaming
    name: str = "extract"

    @property
    def file_schema(self) -> StructType:
        return self.rows.drop(FILE_COLUMN).schema

    def only(self, periods: Iterable[Period]) -> Extract:
        """Filter to the given periods' files, with predicate pushdown to the Parquet scan."""
        file_names = [self.naming.name_of(period) for period in periods]
        return replace(self, rows=self.rows.filter(col(FILE_COLUMN).isin(file_names)))

    def only_month(self, month: int) -> Extract:
        """Filter to one calendar month of any year, with predicate pushdown to the Parquet scan."""
        suffix = f"-{month:02d}{self.naming.suffix}"
        return replace(self, rows=self.rows.filter(col(FILE_COLUMN).endswith(suffix)))

    def monthly_rows(self) -> DataFrame:
        """Return rows from monthly files, replacing the file name with ``year`` and ``month``."""
        file_name = col(FILE_COLUMN)
        monthly_df = self.rows.filter(self.naming.matches(file_name))
        return monthly_df.withColumns(self.naming.period_columns(file_name)).drop(
            FILE_COLUMN
        )

    def periods(self) -> list[Period]:
        return collect_periods(self.monthly_rows())

    def marks(self, periods: Sequence[Period] | None = None) -> dict[Period, str]:
        """Return no fingerprints, since an extract has no file metadata."""
        return {}

    def scan(self, periods: Sequence[Period] | None = None) -> list[Layout]:
        """Plan a scan, treating a requested period with no rows as an empty file.

        An extract cannot distinguish an empty file from a missing one.
        """
        extract = self if periods is None else self.only(periods)
        return [Layout(self.name, extract.monthly_rows())]

    def unpack(self, landing: LandingFolder) -> list[str]:
        """Recreate the source files in a landing folder and return their names."""
        return [
            file_name for batch in self.replay(landing, waves=1) for file_name in batch
        ]

    def replay(self, landing: LandingFolder, waves: int) -> Iterator[list[str]]:
        """Unpack in ``waves`` batches, oldest files first, yielding the file names after each one.

        The extract is split in one pass without a shuffle. Each file is staged and then moved into
        the landing folder, so readers never see a partial file. Files with unsafe names are
        skipped with a warning; this never applies to monthly files.
        """
        partition_prefix = f"{FILE_COLUMN}="
        file_name = col(FILE_COLUMN)
        observation = Observation()
        is_safe = self.naming.matches(file_name).eqNullSafe(True) | _is_valid_filename(
            file_name
        )
        unsafe_name = when(~is_safe, coalesce(file_name, lit("")))
        valid_df = self.rows.observe(
            observation, F.min(unsafe_name).alias("first")
        ).filter(is_safe)
        with landing.path.temporary_folder() as staging:
            with unsorted_writes(valid_df.sparkSession):
                valid_df.write.mode("append").partitionBy(FILE_COLUMN).parquet(
                    str(staging)
                )
            if (first_unsafe_name := observation.get["first"]) is not None:
                log.warning(
                    "Left out files of %s with unsafe names, such as %r",
                    self.name,
                    first_unsafe_name,
                )
            entries = (
                entry
                for entry in staging.entries()
                if entry.startswith(partition_prefix)
            )
            partition_dirs = {
                unquote(entry.removeprefix(partition_prefix)): entry
                for entry in entries
            }
            file_names = sorted(partition_dirs)
            batch_size = math.ceil(len(file_names) / waves)
            for batch_index in range(waves):
                batch = file_names[
                    batch_index * batch_size : (batch_index + 1) * batch_size
                ]
                for file_name in batch:
                    (staging / partition_dirs[file_name]).move_to(
                        landing.path / file_name
                    )
                yield batch
