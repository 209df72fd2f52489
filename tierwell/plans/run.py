"""Entry point for the end-to-end bronze, silver and gold pipeline."""

from __future__ import annotations

import logging
import time
from datetime import datetime

from pyspark.sql import DataFrame

from tierwell.datasets.dataset import Dataset
from tierwell.errors import InvalidArgumentError
from tierwell.periods import Period, Periods
from tierwell.plans import bronze, silver
from tierwell.plans.lake import Lake
from tierwell.sources.landing import LandingFolder
from tierwell.tables.namespace import Namespace

log = logging.getLogger(__name__)

FULL = "full"
INCREMENTAL = "incremental"


def run_lake(
    dataset: Dataset,
    landing_folder: object,
    namespace: Namespace,
    mode: str | None = None,
    periods: Periods | None = None,
    loaded_at: datetime | None = None,
    allow_new_columns: bool = False,
) -> dict[str, DataFrame]:
    """Load bronze, curate silver, publish the gold views and return them by name.

    Args:
        dataset: Definition of the source files, curation rules and gold views.
        landing_folder: Folder containing the monthly files.
        namespace: Target namespace for tables and views. Created if it does not exist.
        mode: ``"full"`` or ``None`` rebuilds everything; ``"incremental"`` overwrites ``periods``.
        periods: Months as ``YYYY-MM``. Ignored in full mode.
        loaded_at: Load timestamp added to each row. Defaults to the current time.
        allow_new_columns: Whether files may add columns to the bronze schema.
    """
    if mode not in (None, FULL, INCREMENTAL):
        raise InvalidArgumentError(
            f"mode must be {FULL!r} or {INCREMENTAL!r}, got {mode!r}"
        )
    start_time = time.monotonic()
    lake = Lake(namespace, dataset)
    landing = LandingFolder(lake.spark, landing_folder, dataset.naming)
    if mode == INCREMENTAL:
        reloaded_periods = bronze.load_periods(
            lake, landing, periods, loaded_at, allow_new_columns
        )
        silver.refresh_incrementally(lake, reloaded_periods)
    else:
        bronze.load_full(lake, landing, loaded_at, allow_new_columns)
        silver.rebuild(lake)
    lake.publish_views()
    log.info("Finished %s in %.1f s", namespace.name, time.monotonic() - start_time)
    return lake.views()


def resume_lake(lake: Lake) -> list[Period]:
    """Resume a run that stopped after bronze and return the refreshed silver periods."""
    refreshed_periods = silver.refresh_incrementally(lake)
    lake.publish_views()
    return refreshed_periods
