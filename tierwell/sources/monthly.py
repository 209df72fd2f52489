"""The interface that loads require from a source of monthly files."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from tierwell.periods import Period


class Layout(NamedTuple):
    """The rows of all files that share one schema, with the ``year`` and ``month`` of each file."""

    origin: str
    rows: DataFrame


class MonthlySource(Protocol):
    def periods(self) -> list[Period]:
        """Return the periods that have a file."""

    def marks(self, periods: Sequence[Period] | None = None) -> dict[Period, str]:
        """Return a fingerprint per file, where available, that changes when it is redelivered."""

    def scan(self, periods: Sequence[Period] | None = None) -> list[Layout]:
        """Plan a scan of the given periods' files, or of all monthly files."""
