"""Derived tables that are refreshed incrementally, by period, from a source table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tierwell.periods import Period, in_periods
from tierwell.tables.table import PeriodTable, cluster_by_period


@dataclass(frozen=True)
class DerivedTable:
    """A table in which each period depends only on the same period of its source.

    After a reload, only the reloaded periods need refreshing. Set ``shrinks`` if ``derive``
    keeps a small fraction of its input or shuffles it; the output is then clustered by period
    to avoid writing many small files.
    """

    table: PeriodTable
    derive: Callable[[DataFrame], DataFrame]
    shrinks: bool = False

    def rebuild(self, source_df: DataFrame) -> DataFrame:
        """Overwrite the whole table and return it."""
        self.table.replace_all(self._rows(source_df))
        return self.table.read()

    def refresh(self, source_df: DataFrame, periods: Sequence[Period]) -> DataFrame:
        """Overwrite ``periods``, reading only those from ``source_df``, and return the table.

        New source columns that ``derive`` passes through are added to the table schema.
        """
        if periods:
            derived_df = self._rows(source_df.filter(in_periods(periods)))
            self.table.replace_periods(derived_df, periods, widen=True)
        return self.table.read()

    def _rows(self, source_df: DataFrame) -> DataFrame:
        derived_df = self.derive(source_df)
        return cluster_by_period(derived_df) if self.shrinks else derived_df
