"""Helpers for creating, configuring and using the Spark session."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_PARALLEL_JOBS = 8

# Applied unless set by the cluster. Unlike INT96, TIMESTAMP_MICROS has Parquet statistics.
PREFERRED_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Enough for a task that writes five years of monthly partitions.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 64

_unsorted_writers: list[SparkSession] = []
_unsorted_writers_lock = threading.Lock()


def build_session(
    app_name: str = "tierwell",
    master: str | None = None,
    config: Mapping[str, object] | None = None,
) -> SparkSession:
    """Get or create a session. Results do not depend on its config, so any classic session works.

    Spark Connect is not supported, because files are listed through the session's JVM.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(config or {})).getOrCreate()
    for key, value in PREFERRED_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_values = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers in a ``with`` block, so partitioned writes skip the sort.

    By default a task first sorts its rows by partition, buffering them uncompressed, whereas open
    writers buffer only compressed row groups. A task that reaches ``OPEN_FILES`` falls back to
    sorting its remaining rows. A limit set by the cluster takes precedence. Blocks may overlap
    across threads; the default is restored when the last one exits.
    """
    with _unsorted_writers_lock:
        owns_setting = (
            spark in _unsorted_writers
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)
            _unsorted_writers.append(spark)
    try:
        yield
    finally:
        if owns_setting:
            with _unsorted_writers_lock:
                _unsorted_writers.remove(spark)
                if spark not in _unsorted_writers:
                    spark.conf.unset(OPEN_FILES_SETTING)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_metadata_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small metadata DataFrame, using Arrow to avoid starting a Python worker."""
    schema, rows = StructType.fromDDL(schema_ddl), list(rows)
    columns = {
        name: [row[position] for row in rows]
        for position, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
