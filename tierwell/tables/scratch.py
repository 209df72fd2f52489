"""Scratch space on shared storage that all executors can access and that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tierwell.errors import InvalidArgumentError
from tierwell.functions.names import quoted
from tierwell.session import settings
from tierwell.sources.filesystem import StoragePath

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SCOPE_FOLDER = "tierwell.scratch.folder"
_SCOPE_NAME = "tierwell.scratch.name"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions may leave it unconfigured."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise InvalidArgumentError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tierwell-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the active scratch scope or the checkpoint directory."""
    parent_dir = spark.conf.get(_SCOPE_FOLDER, None) or get_checkpoint_dir(spark)
    return f"{parent_dir}/tierwell-{uuid.uuid4().hex}"


def new_namespace_name(spark: SparkSession, prefix: str) -> str:
    """Return a unique catalog name for a namespace located at a ``new_scratch_path``."""
    return f"{prefix}_{spark.conf.get(_SCOPE_NAME, '')}{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up the scratch directories and namespaces the session creates in a ``with`` block.

    DataFrames may read from these, so collect them or write them elsewhere before the block exits.
    A scope applies to all threads of its session; use a separate session for each concurrent job.
    """
    scope_id = uuid.uuid4().hex
    with scratch_folder(spark) as scratch_dir:
        try:
            with settings(
                spark, {_SCOPE_FOLDER: f"{scratch_dir}/scope", _SCOPE_NAME: scope_id}
            ):
                yield
        finally:
            for (namespace,) in spark.sql(
                f"SHOW SCHEMAS LIKE '*_{scope_id}*'"
            ).collect():
                spark.sql(f"DROP SCHEMA {quoted(namespace)} CASCADE")


def scratch_folder(spark: SparkSession) -> AbstractContextManager[StoragePath]:
    """Provide a temporary directory under the checkpoint directory, deleted on context exit."""
    return StoragePath(spark, get_checkpoint_dir(spark)).temporary_folder()


def materialize(df: DataFrame, path: object | None = None) -> DataFrame:
    """Write a DataFrame to a new directory and read it back, durably truncating its lineage.

    Upstream shuffle files are cleaned up immediately instead of at the next garbage collection.
    """
    spark = df.sparkSession
    path = str(path or new_scratch_path(spark))
    with settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    ):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(
    df: DataFrame, metric: Column, path: object | None = None
) -> tuple[DataFrame, object]:
    """Like ``materialize``, but also return an aggregate metric observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, metric.alias("measure")), path
    )
    return materialized_df, observation.get["measure"]
