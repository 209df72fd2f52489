"""Configuration model for a dataset delivered as monthly files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from tierwell.operators.rules import Curation
from tierwell.periods import PERIOD_COLUMNS, LOAD_TIMESTAMP_COLUMN, FileNaming


@dataclass(frozen=True)
class Dataset:
    """A dataset's file naming, schemas, validation rules and gold views.

    Types use the ``DataFrame.dtypes`` format, and names are lowercase.

    Attributes:
        name: The table name suffix, as in ``bronze_<name>``.
        naming: The naming convention for the monthly files.
        types: The columns required in every file, mapped to their bronze types.
        silver: The silver schema and row validation rules.
        views: The gold view queries by name; ``{silver}`` is a placeholder for the silver table.
        match_key: The columns used to match a corrected record to its original within a period.
    """

    name: str
    naming: FileNaming
    types: Mapping[str, str]
    silver: Curation
    views: Mapping[str, str]
    match_key: tuple[str, ...] = ()

    @property
    def bronze_columns(self) -> list[str]:
        return [*self.types, *PERIOD_COLUMNS, LOAD_TIMESTAMP_COLUMN]
