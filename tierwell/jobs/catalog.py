"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierwell.jobs import (
    audits,
    curation,
    estimates,
    gold,
    lake,
    loads,
    predictions,
    reports,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public ``(spark, data_dir)`` functions defined in job modules, keyed by name."""
    modules = (
        lake,
        loads,
        curation,
        gold,
        audits,
        reports,
        estimates,
        predictions,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
