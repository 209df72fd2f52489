"""Reloads that can be rolled back even after the previous source files are gone."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, unix_seconds

from tierwell.errors import InvalidArgumentError, LakeError
from tierwell.operators.conform import resolve_load_timestamp
from tierwell.periods import LOAD_TIMESTAMP_COLUMN, Period, Periods, parse_periods
from tierwell.plans import bronze
from tierwell.plans.lake import Lake
from tierwell.session import create_metadata_df
from tierwell.sources.monthly import MonthlySource
from tierwell.tables.table import Table

_JOURNAL_SCHEMA = (
    f"load_number int, undone boolean, {LOAD_TIMESTAMP_COLUMN} timestamp, periods array<string>,"
    " saved_rows string"
)


class ReversibleLoads:
    """Backs up the rows that a reload will overwrite and records the load in a journal.

    The backup and the journal entry are written first, so even a load that fails partway can be
    rolled back. This costs one extra read and write of the overwritten periods.
    """

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self.journal = Table(lake.namespace, f"{lake.bronze.name}_loads")

    def load_periods(
        self, source: MonthlySource, periods: Periods, loaded_at: datetime | None = None
    ) -> list[Period]:
        periods = parse_periods(periods)
        load_timestamp = resolve_load_timestamp(loaded_at)
        table = self.lake.bronze
        backup_path = None
        if table.exists():
            backup_path = f"{table.location}_replaced/{uuid.uuid4().hex}"
            table.read(periods).write.parquet(backup_path)
        load_number = 1
        if self.journal.exists():
            load_number += self.journal.read().agg(F.max("load_number")).first()[0]
        self._note(
            (load_number, False, load_timestamp, list(map(str, periods)), backup_path)
        )
        try:
            return bronze.load_periods(self.lake, source, periods, load_timestamp)
        except LakeError:
            self._note_undone(load_number)
            raise

    def history(self) -> DataFrame:
        """Return each load's number, timestamp, periods and whether it was undone or rejected."""
        detail_columns = ("undone", LOAD_TIMESTAMP_COLUMN, "periods", "saved_rows")
        entries_by_load = self.journal.read().groupBy("load_number")
        return entries_by_load.agg(
            *(F.max(name).alias(name) for name in detail_columns)
        )

    def undo_last(self) -> list[Period]:
        """Roll back the latest load not yet undone, restoring the previous rows and timestamps."""
        last_load = self.journal.exists() and (
            self.history()
            .filter(~col("undone"))
            .withColumn("stamp_seconds", unix_seconds(LOAD_TIMESTAMP_COLUMN))
            .orderBy(desc("load_number"))
            .first()
        )
        if not last_load:
            raise InvalidArgumentError("there is no load to undo")
        periods = parse_periods(last_load.periods)
        table = self.lake.bronze
        current_df = table.read(periods)
        if not current_df.filter(
            unix_seconds(LOAD_TIMESTAMP_COLUMN) > last_load.stamp_seconds
        ).isEmpty():
            raise InvalidArgumentError(
                f"a later load that is not in the journal has changed {last_load.periods}"
            )
        self.lake.loaded_files.update({}, forget=periods)
        if last_load.saved_rows:
            backup_df = self.lake.spark.read.schema(current_df.schema).parquet(
                last_load.saved_rows
            )
            table.replace_periods(backup_df.filter(~self.lake.is_withdrawn()), periods)
        else:
            table.drop_periods(periods)
        self._note_undone(last_load.load_number)
        return periods

    def _note_undone(self, load_number: int) -> None:
        self._note((load_number, True, None, None, None))

    def _note(self, entry: tuple) -> None:
        self.journal.append(
            create_metadata_df(self.lake.spark, [entry], _JOURNAL_SCHEMA)
        )
