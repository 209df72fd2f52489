"""Bronze as a catalog view over immutable loads, supporting concurrent writers and readers.

Each load is written to its own table. Publishing it redefines a single view, which selects each
period from the load with the latest timestamp. Loads therefore become visible atomically and
never affect running queries. The view uses the bronze table's name, so silver, the gold views
and ``inspect`` work on it unchanged.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from typing import NamedTuple

from pyspark.sql.types import StructType

from tierwell.errors import naming_data_faults
from tierwell.functions.names import sql_string_literal
from tierwell.operators.conform import resolve_load_timestamp
from tierwell.periods import LOAD_TIMESTAMP_COLUMN, Period, Periods, parse_periods
from tierwell.plans.bronze import build_bronze_rows
from tierwell.plans.lake import Lake
from tierwell.sources.monthly import MonthlySource

_LOAD_TYPES = {"year": "string", "month": "string", LOAD_TIMESTAMP_COLUMN: "timestamp"}
_PERIOD_PREDICATE = "year = '{0.year:04d}' AND month = '{0.month:02d}'"


class StagedLoad(NamedTuple):
    """A load that is written but not yet registered in the catalog. Names sort by timestamp."""

    name: str
    periods: list[Period]
    schema: StructType


class ConcurrentLoads:
    """Concurrent loads for a bronze layer with no other writers. Loads last as long as the catalog."""

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self._prefix = f"{lake.bronze.name}_load_"

    def load_periods(
        self, source: MonthlySource, periods: Periods, loaded_at: datetime | None = None
    ) -> None:
        self.publish(self.stage(source, periods, loaded_at))

    def stage(
        self, source: MonthlySource, periods: Periods, loaded_at: datetime | None = None
    ) -> StagedLoad:
        """Write the given periods to a new location that is not yet visible to readers."""
        lake = self.lake
        periods = parse_periods(periods)
        load_ts = resolve_load_timestamp(loaded_at)
        name = f"{self._prefix}{load_ts:%Y%m%d%H%M%S}_{uuid.uuid4().hex}"
        target_types = {**lake.dataset.types, **_LOAD_TYPES}
        df = build_bronze_rows(
            lake.dataset, source.scan(periods), load_ts, target_types
        )
        with naming_data_faults():
            df.filter(~lake.is_withdrawn()).write.parquet(
                f"{lake.namespace.location}/{name}"
            )
        return StagedLoad(name, periods, df.schema)

    def publish(self, load: StagedLoad) -> None:
        """Register the load's table and update the view to include it.

        The view is redefined if another load was registered in the meantime, so the last run to
        finish publishes a view of all loads and no locking is needed.
        """
        namespace = self.lake.namespace
        self.lake.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {namespace.qualified(load.name)}"
            f" ({load.schema.toNullable().toDDL()}) USING parquet"
            f" LOCATION {sql_string_literal(f'{namespace.location}/{load.name}')}"
            f" COMMENT '{' '.join(map(str, load.periods))}'"
        )
        published_tables = None
        while published_tables != (registered_tables := self._newest_first()):
            namespace.publish_view(
                self.lake.bronze.name, self._query(registered_tables)
            )
            published_tables = registered_tables

    def _newest_first(self) -> list[str]:
        tables = self.lake.namespace.names(f"{self._prefix}*")
        return [
            self.lake.namespace.qualified(name) for name in sorted(tables, reverse=True)
        ]

    def _query(self, tables: list[str]) -> str:
        """Build the view's SQL, selecting each period from the first table that lists it.

        Rows are clustered by period, so Parquet statistics let readers skip the other periods.
        """
        seen_periods, selects = set(), []
        for table in tables:
            table_periods = parse_periods(
                self.lake.spark.catalog.getTable(table).description.split()
            )
            if unseen_periods := sorted(set(table_periods) - seen_periods):
                predicate = " OR ".join(map(_PERIOD_PREDICATE.format, unseen_periods))
                selects.append(f"SELECT * FROM {table} WHERE {predicate}")
                seen_periods.update(unseen_periods)
        return " UNION ALL ".join(selects)
