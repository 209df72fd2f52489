"""The catalog namespace that holds a data lake's tables and views."""

from __future__ import annotations

from functools import cached_property, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tierwell.errors import InvalidArgumentError
from tierwell.functions.names import quoted, sql_string_literal
from tierwell.session import create_metadata_df
from tierwell.sources.filesystem import StoragePath

_INVENTORY_SCHEMA = (
    "object_name string, object_type string, column_count int, row_count bigint"
)


class Namespace:
    """A database in the session catalog. Its location defaults to the warehouse directory."""

    def __init__(
        self, spark: SparkSession, name: str, location: object | None = None
    ) -> None:
        self.spark = spark
        self.name = name
        self._identifier = ".".join(quoted(part) for part in name.split("."))
        self._requested_location = location and str(StoragePath(spark, location))

    def qualified(self, name: str) -> str:
        return f"{self._identifier}.{quoted(name)}"

    def create(self) -> None:
        """Create the namespace if it does not exist."""
        location = self._requested_location
        location_clause = f"LOCATION {sql_string_literal(location)}" if location else ""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._identifier} {location_clause}"
        )

    def use(self) -> None:
        """Make this the session's current namespace, so SQL can use unqualified names."""
        self.create()
        self.spark.sql(f"USE {self._identifier}")

    @cached_property
    def location(self) -> str:
        """The root directory of the tables. Creates the namespace if it does not exist."""
        self.create()
        metadata = dict(self.spark.sql(f"DESCRIBE SCHEMA {self._identifier}").collect())
        actual_location = str(StoragePath(self.spark, unquote(metadata["Location"])))
        if self._requested_location not in (None, actual_location):
            raise InvalidArgumentError(
                f"namespace {self.name} already exists at {actual_location}"
            )
        return actual_location

    def read(self, name: str) -> DataFrame:
        """Read a table or view by name."""
        return self.spark.table(self.qualified(name))

    def publish_view(self, name: str, query: str) -> None:
        """Create a view, or atomically replace its definition."""
        self.create()
        view = self.qualified(name)
        # CREATE OR REPLACE drops the view first, so a concurrent reader could find it missing.
        command = (
            "ALTER VIEW"
            if self.spark.catalog.tableExists(view)
            else "CREATE OR REPLACE VIEW"
        )
        self.spark.sql(f"{command} {view} AS {query}")

    def names(self, pattern: str) -> list[str]:
        """List the table and view names that match ``pattern``, where ``*`` is a wildcard."""
        tables_df = self.spark.sql(
            f"SHOW TABLES IN {self._identifier} LIKE {sql_string_literal(pattern)}"
        )
        return [
            name for _, name, is_temporary in tables_df.collect() if not is_temporary
        ]

    def objects(self) -> dict[str, str]:
        """Map each object name to its type, ``table`` or ``view``."""
        self.create()
        object_types = {}
        for command, object_type in (("SHOW TABLES", "table"), ("SHOW VIEWS", "view")):
            for _, name, is_temporary in self.spark.sql(
                f"{command} IN {self._identifier}"
            ).collect():
                if not is_temporary:
                    object_types[name] = object_type
        return object_types

    def drop(self, name: str) -> None:
        """Drop a table or view from the catalog if it exists. External tables keep their files."""
        if object_type := self.objects().get(name):
            self.spark.sql(f"DROP {object_type} IF EXISTS {self.qualified(name)}")

    def inventory(self) -> DataFrame:
        """Return one row per object with its column and row counts, computed in a single query."""
        count_dfs = [create_metadata_df(self.spark, [], _INVENTORY_SCHEMA)]
        for name, object_type in self.objects().items():
            df = self.read(name)
            metadata_cols = map(lit, (name, object_type, len(df.columns)))
            count_dfs.append(df.agg(*metadata_cols, count("*")))
        return reduce(DataFrame.union, count_dfs)
