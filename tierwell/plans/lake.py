"""The bronze, silver and gold layers of a dataset, with their table names and paths."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tierwell.datasets.dataset import Dataset
from tierwell.errors import InvalidArgumentError
from tierwell.sources.filesystem import StoragePath
from tierwell.tables.namespace import Namespace
from tierwell.tables.notes import PeriodFingerprintStore
from tierwell.tables.table import PeriodTable


@dataclass(frozen=True)
class Lake:
    """A dataset's layers: bronze (all ingested rows), silver (validated rows) and gold (views)."""

    namespace: Namespace
    dataset: Dataset

    @property
    def spark(self) -> SparkSession:
        return self.namespace.spark

    @property
    def bronze(self) -> PeriodTable:
        return PeriodTable(self.namespace, f"bronze_{self.dataset.name}", padded=True)

    @property
    def silver(self) -> PeriodTable:
        return PeriodTable(self.namespace, f"silver_{self.dataset.name}")

    @property
    def quarantine(self) -> PeriodTable:
        """Bronze rows that fail the silver rules. Exists only if a job opted to keep them."""
        return PeriodTable(
            self.namespace, f"quarantine_{self.dataset.name}", padded=True
        )

    @property
    def unreadable(self) -> PeriodTable:
        """The raw text of rows that a lenient load could not fully parse."""
        return PeriodTable(
            self.namespace, f"unreadable_{self.dataset.name}", padded=True
        )

    @property
    def loaded_files(self) -> PeriodFingerprintStore:
        """The fingerprint of each period's source file as of its last load into bronze."""
        return PeriodFingerprintStore(
            StoragePath(self.spark, f"{self.bronze.location}_loaded.json")
        )

    @property
    def curated(self) -> PeriodFingerprintStore:
        """The fingerprint of each silver period's rules and files when last known up to date."""
        return PeriodFingerprintStore(
            StoragePath(self.spark, f"{self.silver.location}_curated.json")
        )

    @property
    def erasure_requests(self) -> StoragePath:
        """A folder of SQL conditions, one per file, matching rows to exclude from the lake."""
        return StoragePath(self.spark, f"{self.bronze.location}_erasures")

    def is_withdrawn(self) -> Column:
        """Return a predicate for bronze rows that match any erasure request. Never null."""
        folder = self.erasure_requests
        predicate = lit(False)
        for name in folder.entries():
            if name.endswith(".sql"):
                predicate |= expr((folder / name).read_text()).eqNullSafe(True)
        return predicate

    def publish_views(self, views: Mapping[str, str] | None = None) -> None:
        """Create or replace views over silver, defaulting to the dataset's views.

        Views reflect later changes to silver without being republished.
        """
        if not self.silver.exists():
            raise InvalidArgumentError(
                f"there is no table {self.silver.identifier} to publish views over"
            )
        for name, query in (views or self.dataset.views).items():
            self.namespace.publish_view(
                name, query.replace("{silver}", self.silver.identifier)
            )

    def reopen(self) -> None:
        """Re-register the stored layers for SQL access in a session without a metastore."""
        for table in (self.bronze, self.quarantine, self.unreadable):
            table.exists()
        if (
            self.silver.exists()
            and self.dataset.views.keys() - self.namespace.objects().keys()
        ):
            self.publish_views()

    def views(self) -> dict[str, DataFrame]:
        """Return the published gold views, keyed by name."""
        return {name: self.namespace.read(name) for name in self.dataset.views}
