"""Data quality and reconciliation jobs for source files and lake layers."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierwell.analytics import audits
from tierwell.datasets.taxi import TAXI
from tierwell.jobs.inputs import (
    EXTRACTS,
    RELOADED_PERIODS,
    Workspace,
    read_bronze,
    read_extract,
    read_table,
    read_trips,
    read_zones,
)
from tierwell.operators.changes import diff_rows
from tierwell.operators.distributions import drift_between_periods
from tierwell.operators.profile import profile_columns, reconcile_layers
from tierwell.periods import PERIOD_COLUMNS
from tierwell.session import run_in_parallel
from tierwell.sources.drift import detect_schema_drift
from tierwell.sources.uploads import audit_uploads


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's status (current, superseded or ignored) and row count."""
    extracts = [read_extract(spark, data_dir, name) for name in EXTRACTS]
    return audit_uploads(
        read_table(spark, data_dir, "landing_files"), TAXI.naming, extracts
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monthly file's schema with the declared bronze schema."""
    workspace = Workspace(spark, data_dir)

    def build_report(name: str) -> DataFrame:
        drift = detect_schema_drift(workspace.landing(name), TAXI.types)
        return drift.select(lit(name).alias("table_name"), "*")

    reports = run_in_parallel(
        spark, *(partial(build_report, name) for name in EXTRACTS)
    )
    return reduce(DataFrame.union, reports)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values and range of every trip column by month."""
    return profile_columns(
        read_bronze(spark, data_dir, "trips", "trips_retyped"), list(TAXI.types)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts between bronze and silver, with rejections by rule."""
    bronze = read_bronze(spark, data_dir)
    report = reconcile_layers(
        bronze, TAXI.silver.curate(bronze), TAXI.silver, "total_amount"
    )
    return report.drop("null_year", "null_month")


def quarantine_revenue_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue excluded from the metrics by silver validation, by rejection reason."""
    return audits.summarize_rejected_revenue(
        TAXI.silver.rejected(read_bronze(spark, data_dir))
    )


def reload_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that reloading the resent months would add to or remove from bronze."""

    def read_reloaded_periods(name: str) -> DataFrame:
        bronze = read_bronze(spark, data_dir, name, periods=RELOADED_PERIODS)
        return bronze.select(*TAXI.types, *PERIOD_COLUMNS)

    return diff_rows(
        read_reloaded_periods("trips"), read_reloaded_periods("trips_resent")
    )


def out_of_period_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips by the offset between their pickup month and source file month."""
    return audits.pickups_by_month_offset(read_trips(spark, data_dir))


def trip_plausibility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report implausible trips in silver and how excluding them would change the mean."""
    return audits.audit_plausibility_rules(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def fare_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trip totals with the sum of their charges in the original and latest schemas."""
    return audits.reconcile_fare_totals(
        read_bronze(spark, data_dir, "trips", "trips_extended")
    )


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor feed gaps longer than six hours. The affected months may need a reload."""
    return audits.find_vendor_activity_gaps(read_bronze(spark, data_dir))


def amount_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in amounts, which can reveal fare changes or bad files."""
    drift = drift_between_periods(read_trips(spark, data_dir), "total_amount")
    return drift.withColumnsRenamed(
        {"row_count": "trip_count", "previous_rows": "previous_trips"}
    )


def route_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose amount is a high or low outlier for their route."""
    return audits.find_amount_outliers(read_trips(spark, data_dir))
