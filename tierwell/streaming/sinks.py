"""Build table sinks and run streaming queries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tierwell.errors import InvalidArgumentError, naming_data_faults
from tierwell.periods import PERIOD_COLUMNS
from tierwell.session import settings, unsorted_writes
from tierwell.tables.table import PeriodTable

Writers = Mapping[str, DataStreamWriter]


def build_append_writer(table: PeriodTable, stream_df: DataFrame) -> DataStreamWriter:
    """Build an exactly-once append writer. The stream must be the table's only writer.

    With Spark's file sink, readers see only the files in its metadata log, so rows previously
    written by a batch job would be hidden.
    """
    if not table.is_streamed() and table.periods():
        raise InvalidArgumentError(
            f"{table.identifier} holds rows that were not written by a stream"
        )
    table.create(stream_df.schema)
    writer = stream_df.writeStream.format("parquet").partitionBy(*PERIOD_COLUMNS)
    return writer.option("path", table.location)


def run_available_now(
    spark: SparkSession,
    writers: Writers,
    checkpoint_root: object,
    state_partitions: int | None = None,
) -> None:
    """Run the named writers concurrently over all available input, then stop them.

    Each query checkpoints under its name in ``checkpoint_root`` and resumes there on the next run.
    Every state partition writes files in every micro-batch, so aggregations with little state
    should set ``state_partitions`` lower than the session's value for full-table shuffles.
    """
    queries = []
    shuffle_config = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    with unsorted_writes(spark):
        try:
            with settings(spark, shuffle_config):
                for name, writer in writers.items():
                    writer = writer.option(
                        "checkpointLocation", f"{checkpoint_root}/{name}"
                    )
                    queries.append(writer.trigger(availableNow=True).start())
            with naming_data_faults():
                for query in queries:
                    query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
