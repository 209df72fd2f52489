"""Calendar months, the unit in which data is delivered, partitioned and overwritten."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, floor, lit, lpad, pmod, substring

from tierwell.errors import InvalidArgumentError

PERIOD_COLUMNS = ("year", "month")
LOAD_TIMESTAMP_COLUMN = "dat_import"

_PERIOD_PATTERN = "([0-9]{4})-(0[1-9]|1[0-2])"


@dataclass(frozen=True, order=True)
class Period:
    """A calendar month, formatted as ``YYYY-MM``."""

    year: int
    month: int

    @classmethod
    def parse(cls, value: Period | str) -> Period:
        if isinstance(value, Period):
            return value
        match = re.fullmatch(_PERIOD_PATTERN, value) if isinstance(value, str) else None
        if not match:
            raise InvalidArgumentError(f"{value!r} is not a period of the form YYYY-MM")
        return cls(int(match.group(1)), int(match.group(2)))

    @classmethod
    def from_index(cls, index: int) -> Period:
        return cls(index // 12, index % 12 + 1)

    @property
    def index(self) -> int:
        """Months since January of year 0, so that consecutive periods differ by one."""
        return self.year * 12 + self.month - 1

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


Periods = Iterable[Period | str]


def parse_periods(values: Periods | None) -> list[Period]:
    """Validate a list of periods and return it sorted and deduplicated."""
    if values is None or isinstance(values, str):
        raise InvalidArgumentError(f"a list of periods is required, got {values!r}")
    periods = sorted({Period.parse(value) for value in values})
    if not periods:
        raise InvalidArgumentError("the list of periods is empty")
    return periods


def period_index() -> Column:
    """Return a row's ``Period.index``. ``year`` and ``month`` may be strings or numbers."""
    return expr("CAST(year AS INT) * 12 + CAST(month AS INT) - 1")


def period_columns(index: Column, padded: bool = False) -> list[Column]:
    """Convert a period index to ``year`` and ``month``, as integers or zero-padded strings."""
    year = floor(index / 12).cast("int")
    month = (pmod(index, lit(12)) + 1).cast("int")
    if padded:
        year = lpad(year.cast("string"), 4, "0")
        month = lpad(month.cast("string"), 2, "0")
    return [year.alias("year"), month.alias("month")]


def in_periods(periods: Iterable[Period]) -> Column:
    """Return a predicate for the given periods. On a period table it prunes partitions."""
    return period_index().isin([period.index for period in periods])


def lookup_by_period(values_by_period: Mapping[Period, int]) -> Column:
    """Look up the value for each row's period, or null if there is none."""
    pairs = ", ".join(
        f"{period.index}, {value:d}" for period, value in values_by_period.items()
    )
    return expr(f"CAST(map({pairs}) AS MAP<INT, BIGINT>)")[period_index()]


def collect_periods(df: DataFrame) -> list[Period]:
    """Return the sorted distinct periods in ``df``. Collects at most one row per month."""
    indexes = df.select(*PERIOD_COLUMNS).distinct().select(period_index()).collect()
    return sorted(Period.from_index(index) for (index,) in indexes)


@dataclass(frozen=True)
class FileNaming:
    """Naming convention for monthly files: exactly ``<prefix>YYYY-MM<suffix>``, case-sensitive."""

    prefix: str
    suffix: str = ".parquet"

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9._-]*", self.prefix + self.suffix):
            raise InvalidArgumentError(
                "file names may hold only ASCII letters, digits, '.', '_' and '-'"
            )

    def __str__(self) -> str:
        return f"{self.prefix}YYYY-MM{self.suffix}"

    @property
    def _pattern(self) -> str:
        return re.escape(self.prefix) + _PERIOD_PATTERN + re.escape(self.suffix)

    @property
    def glob(self) -> str:
        """The Hadoop path glob that matches the same file names."""
        return self.prefix + "[0-9][0-9][0-9][0-9]-{0[1-9],1[0-2]}" + self.suffix

    def name_of(self, period: Period) -> str:
        return f"{self.prefix}{period}{self.suffix}"

    def period_of(self, file_name: str) -> Period | None:
        match = re.fullmatch(self._pattern, file_name)
        return Period(int(match.group(1)), int(match.group(2))) if match else None

    def matches(self, file_name: Column) -> Column:
        return file_name.startswith(self.prefix) & file_name.rlike(
            rf"\A{self._pattern}\z"
        )

    def period_columns(self, file_name: Column) -> dict[str, Column]:
        """Extract zero-padded ``year`` and ``month`` from a file name that is known to match.

        Matching names are ASCII, and slicing bytes is several times cheaper than slicing strings.
        """
        start = len(self.prefix) + 1
        name_bytes = file_name.cast("binary")
        return {
            "year": substring(name_bytes, start, 4).cast("string"),
            "month": substring(name_bytes, start + 5, 2).cast("string"),
        }

    def name_for_time(self, timestamp: Column) -> Column:
        """Return the file name for a timestamp's month, or null if the timestamp is null."""
        period = substring(timestamp.cast("date").cast("string"), 1, 7)
        return concat(lit(self.prefix), period, lit(self.suffix))
