"""Data quality checks that redelivered files must pass before overwriting published data."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit, struct

from tierwell.periods import PERIOD_COLUMNS, Period, period_index
from tierwell.plans import bronze, silver
from tierwell.plans.lake import Lake
from tierwell.session import create_metadata_df
from tierwell.sources.monthly import MonthlySource

_ASSESSMENT_SCHEMA = "year int, month int, old_rows bigint, new_rows bigint, valid_rows bigint, decision string"


class Assessment(NamedTuple):
    year: int
    month: int
    old_rows: int
    new_rows: int
    valid_rows: int
    decision: str


@dataclass(frozen=True)
class QualityGate:
    """Thresholds on a file's share of valid rows and its row count relative to existing data."""

    min_valid_percent: int = 85
    min_size_percent: int = 80

    def passes(self, old_rows: int, new_rows: int, valid_rows: int) -> bool:
        return (
            100 * valid_rows >= self.min_valid_percent * new_rows
            and 100 * new_rows >= self.min_size_percent * old_rows
        )

    def assess(self, lake: Lake, source: MonthlySource) -> list[Assessment]:
        """Evaluate each monthly file against the thresholds without modifying the lake."""
        index, periods = period_index(), source.periods()
        if not periods:
            return []
        df = bronze.build_bronze_rows(
            lake.dataset, source.scan(), allow_new_columns=True
        )
        is_valid = lake.dataset.silver.passes(df)
        counts_df = df.groupBy(index).agg(struct(count("*"), count_if(is_valid)))
        new_counts = dict(counts_df.collect())
        old_counts = {}
        if lake.bronze.exists():
            old_counts = dict(
                lake.bronze.read(periods).groupBy(index).count().collect()
            )

        assessments = []
        for period in periods:
            counts = (
                old_counts.get(period.index, 0),
                *new_counts.get(period.index, (0, 0)),
            )
            decision = "published" if self.passes(*counts) else "held"
            assessments.append(Assessment(period.year, period.month, *counts, decision))
        return assessments

    def publish(
        self, lake: Lake, source: MonthlySource, loaded_at: datetime | None = None
    ) -> DataFrame:
        """Load the files that pass the checks into bronze and silver, and skip the rest.

        All files are assessed before the first write. Returns the assessments, each with the
        resulting silver row count for its period.
        """
        assessments = self.assess(lake, source)
        passed = [result for result in assessments if result.decision == "published"]
        if periods := [Period(result.year, result.month) for result in passed]:
            silver.refresh(lake, bronze.load_periods(lake, source, periods, loaded_at))

        report_df = create_metadata_df(lake.spark, assessments, _ASSESSMENT_SCHEMA)
        if not lake.silver.exists():
            return report_df.withColumn("silver_rows", lit(0).cast("bigint"))
        silver_df = lake.silver.read(
            Period(result.year, result.month) for result in assessments
        )
        counts_df = silver_df.groupBy(*PERIOD_COLUMNS).agg(
            count("*").alias("silver_rows")
        )
        return report_df.join(counts_df, list(PERIOD_COLUMNS), "left").fillna(
            0, "silver_rows"
        )
