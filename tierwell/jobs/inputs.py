"""Input table readers, load timestamps and a scratch lake workspace for jobs.

Five extracts combine the delivered trip files, with one schema each: ``trips`` (initial delivery),
``trips_resent`` (resent months), ``trips_retyped`` (different numeric types), ``trips_extended``
(an extra fee column) and ``trips_text`` (all strings). ``landing_files`` is the upload log,
``taxi_zones`` the zone lookup and ``lineitem`` a table of order lines.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierwell.analytics.trips import filter_valid_trips
from tierwell.datasets.dataset import Dataset
from tierwell.datasets.taxi import TAXI
from tierwell.periods import Period, parse_periods
from tierwell.plans import bronze, silver
from tierwell.plans.lake import Lake
from tierwell.session import run_in_parallel
from tierwell.sources.extract import Extract
from tierwell.sources.landing import LandingFolder
from tierwell.tables.namespace import Namespace
from tierwell.tables.scratch import new_scratch_path, new_namespace_name
from tierwell.tables.table import PeriodTable

FIRST_LOAD_TIME = datetime(2025, 4, 1, 6, tzinfo=UTC)
SECOND_LOAD_TIME = datetime(2025, 4, 2, 6, tzinfo=UTC)
THIRD_LOAD_TIME = datetime(2025, 4, 3, 6, tzinfo=UTC)

# The months that a routine incremental run reloads, and the month resent as an empty file.
RELOADED_PERIODS = parse_periods(["2023-01", "2023-05", "2023-06"])
EMPTIED_PERIOD = Period(2022, 8)

EXTRACTS = ("trips", "trips_resent", "trips_retyped", "trips_extended", "trips_text")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_extract(spark: SparkSession, data_dir: str, name: str = "trips") -> Extract:
    return Extract(read_table(spark, data_dir, name), TAXI.naming, name)


def read_bronze(
    spark: SparkSession,
    data_dir: str,
    *extract_names: str,
    periods: Sequence[Period] | None = None,
    loaded_at: datetime = FIRST_LOAD_TIME,
) -> DataFrame:
    """Read the monthly files of the given extracts (``trips`` by default) as bronze rows."""
    extracts = (
        read_extract(spark, data_dir, name) for name in extract_names or ["trips"]
    )
    layouts = [layout for extract in extracts for layout in extract.scan(periods)]
    return bronze.build_bronze_rows(TAXI, layouts, loaded_at, allow_new_columns=True)


def read_trips(
    spark: SparkSession,
    data_dir: str,
    extract_name: str = "trips",
    periods: Sequence[Period] | None = None,
) -> DataFrame:
    """Read the trips in an extract that pass the silver validation rules."""
    return filter_valid_trips(
        read_bronze(spark, data_dir, extract_name, periods=periods)
    )


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")


class Workspace:
    """A new, empty lake and its landing folders in the shared scratch directory."""

    def __init__(
        self, spark: SparkSession, data_dir: str, dataset: Dataset = TAXI
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.root = new_scratch_path(spark)
        namespace_name = new_namespace_name(spark, dataset.name)
        self.namespace = Namespace(spark, namespace_name, f"{self.root}/lake")
        self.lake = Lake(self.namespace, dataset)

    def extract(self, name: str) -> Extract:
        return read_extract(self.spark, self.data_dir, name)

    def table(self, name: str, padded: bool = False) -> PeriodTable:
        return PeriodTable(self.namespace, name, padded)

    def landing(
        self, *extract_names: str, expected: Iterable[Period] = ()
    ) -> LandingFolder:
        """Create a landing folder containing the files of the given extracts.

        An empty file is written for each ``expected`` period that has no rows in any extract.
        """
        path = f"{self.root}/landing-{uuid.uuid4().hex[:8]}"
        landing = LandingFolder(self.spark, path, self.lake.dataset.naming)
        extracts = [self.extract(name) for name in extract_names]
        run_in_parallel(
            self.spark, *(partial(extract.unpack, landing) for extract in extracts)
        )
        for period in set(expected) - set(landing.periods()):
            landing.add_empty_file(period, extracts[0].file_schema)
        return landing

    def seed_bronze(self, extract_name: str = "trips") -> None:
        """Seed bronze with the initial full load of an extract."""
        bronze.load_full(self.lake, self.extract(extract_name), FIRST_LOAD_TIME)

    def seed_silver(self) -> None:
        """Seed silver with the rows that the initial load of ``trips`` would produce."""
        self.lake.silver.replace_all(self.silver_rows("trips", FIRST_LOAD_TIME))

    def silver_rows(
        self,
        extract_name: str,
        loaded_at: datetime,
        periods: Sequence[Period] | None = None,
    ) -> DataFrame:
        layouts = self.extract(extract_name).scan(periods)
        return TAXI.silver.curate(bronze.build_bronze_rows(TAXI, layouts, loaded_at))

    def seed_and_resend(
        self, expected: Iterable[Period], with_silver: bool = False
    ) -> LandingFolder:
        """Seed the lake with the initial load and return a landing folder of the resent files."""
        seed_tasks = (
            [self.seed_bronze, self.seed_silver] if with_silver else [self.seed_bronze]
        )
        create_landing = partial(self.landing, "trips_resent", expected=expected)
        landing = run_in_parallel(self.spark, create_landing, *seed_tasks)[0]
        if with_silver:
            silver.mark_up_to_date(self.lake, self.lake.bronze.marks())
        return landing
