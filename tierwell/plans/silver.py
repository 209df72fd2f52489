"""Full and incremental refreshes of silver from bronze."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tierwell.operators.changes import find_differing_periods
from tierwell.periods import Period, Periods, parse_periods
from tierwell.plans.derived import DerivedTable
from tierwell.plans.lake import Lake
from tierwell.tables.notes import compute_fingerprint

log = logging.getLogger(__name__)


def _output_tables(lake: Lake, keep_rejected: bool = False) -> list[DerivedTable]:
    curation = lake.dataset.silver
    silver = DerivedTable(lake.silver, curation.curate)
    if keep_rejected or lake.quarantine.exists():
        return [DerivedTable(lake.quarantine, curation.rejected, shrinks=True), silver]
    return [silver]


def rebuild(lake: Lake, keep_rejected: bool = False) -> DataFrame:
    """Rebuild silver from all of bronze and return the stored table.

    With ``keep_rejected``, rejected rows are written to the quarantine table, which is then
    maintained by every later refresh.
    """
    bronze_fingerprints = lake.bronze.marks()
    bronze_df = lake.bronze.read()
    for output in _output_tables(lake, keep_rejected):
        output.rebuild(bronze_df)
    mark_up_to_date(lake, bronze_fingerprints)
    log.info("Rebuilt %s", lake.silver.identifier)
    return lake.silver.read()


def refresh(lake: Lake, periods: Periods) -> DataFrame:
    """Refresh only the given periods. Rules are row-level, so the result matches a rebuild."""
    periods = parse_periods(periods)
    bronze_fingerprints = lake.bronze.marks()
    bronze_df = lake.bronze.read()
    for output in _output_tables(lake):
        output.refresh(bronze_df, periods)
    mark_up_to_date(lake, bronze_fingerprints, periods)
    log.info("Refreshed %s in %s", ", ".join(map(str, periods)), lake.silver.identifier)
    return lake.silver.read()


def find_stale_periods(lake: Lake) -> list[Period]:
    """Return periods where silver or quarantine is out of sync with bronze and the current rules.

    A period is skipped without a scan if the rules and its files in every layer are unchanged
    since it was last marked up to date. All other periods are compared by content.
    """
    if not _has_declared_columns(lake):
        return lake.bronze.periods()
    candidates = _find_changed_periods(lake, lake.bronze.marks())
    return sorted(
        set().union(
            *(
                _find_mismatched_periods(lake, output, candidates)
                for output in _output_tables(lake)
            )
        )
    )


def refresh_incrementally(
    lake: Lake, reloaded_periods: Sequence[Period] = ()
) -> list[Period]:
    """Refresh only the periods needed for silver to match a full rebuild, and return them.

    ``reloaded_periods`` are known to have changed. Other stale periods, caused by an interrupted
    run, appended data or a rule change, are detected from the stored tables as in
    ``find_stale_periods``.
    """
    lake.bronze.finish_rewrite()
    if not _has_declared_columns(lake):
        rebuild(lake)
        return lake.silver.periods()
    bronze_fingerprints = lake.bronze.marks()
    refreshed_periods = set()
    candidates = sorted(
        set(_find_changed_periods(lake, bronze_fingerprints)) - set(reloaded_periods)
    )
    for output in _output_tables(lake):
        periods = sorted(
            {*reloaded_periods, *_find_mismatched_periods(lake, output, candidates)}
        )
        output.refresh(lake.bronze.read(), periods)
        refreshed_periods.update(periods)
    mark_up_to_date(lake, bronze_fingerprints)
    log.info(
        "Caught up on %d periods of %s", len(refreshed_periods), lake.silver.identifier
    )
    return sorted(refreshed_periods)


def mark_up_to_date(
    lake: Lake,
    bronze_fingerprints: Mapping[Period, str],
    periods: Sequence[Period] | None = None,
) -> None:
    """Record silver ``periods`` (default: all) as up to date with ``bronze_fingerprints``."""
    fingerprints = _period_fingerprints(lake, bronze_fingerprints)
    if periods is None:
        lake.curated.update(fingerprints, forget=lake.curated.read())
    else:
        lake.curated.update(
            {
                period: fingerprints[period]
                for period in periods
                if period in fingerprints
            },
            periods,
        )


def _has_declared_columns(lake: Lake) -> bool:
    return lake.silver.types() == dict(lake.dataset.silver.types)


def _period_fingerprints(
    lake: Lake, bronze_fingerprints: Mapping[Period, str]
) -> dict[Period, str]:
    rules = lake.dataset.silver.definition(lake.bronze.read())
    layers = [
        bronze_fingerprints,
        *(output.table.marks() for output in _output_tables(lake)),
    ]
    periods = set().union(*layers)
    return {
        period: compute_fingerprint([rules, *(layer.get(period) for layer in layers)])
        for period in periods
    }


def _find_changed_periods(
    lake: Lake, bronze_fingerprints: Mapping[Period, str]
) -> list[Period]:
    recorded = lake.curated.read()
    current = _period_fingerprints(lake, bronze_fingerprints)
    return [period for period in current if recorded.get(period) != current[period]]


def _find_mismatched_periods(
    lake: Lake, output: DerivedTable, periods: Sequence[Period]
) -> list[Period]:
    if not periods:
        return []
    actual_df = output.table.read(periods)
    expected_df = output.derive(lake.bronze.read(periods))
    common_columns = [name for name in expected_df.columns if name in actual_df.columns]
    return find_differing_periods(actual_df, expected_df, common_columns)
