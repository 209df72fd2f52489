"""Streaming ingestion into bronze and silver for any dataset."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tierwell.datasets.dataset import Dataset
from tierwell.periods import Period, in_periods, lookup_by_period, period_index
from tierwell.plans.bronze import build_bronze_rows
from tierwell.plans.lake import Lake
from tierwell.plans.merging import append_batch, with_batch_id
from tierwell.sources.landing import LandingFolder
from tierwell.sources.monthly import Layout
from tierwell.streaming.sinks import Writers, build_append_writer
from tierwell.tables.table import PeriodTable


def read_bronze_stream(
    dataset: Dataset,
    landing: LandingFolder,
    schema: StructType,
    loaded_at: datetime | None = None,
    max_batch_bytes: int | None = None,
    by_delivery: bool = False,
) -> DataFrame:
    """Stream incoming files with the given schema as bronze rows that share one load timestamp.

    Use a separate landing folder and stream for each schema, and union the streams. For
    ``by_delivery``, see ``LandingFolder.stream``.
    """
    layout = Layout(
        str(landing.path), landing.stream(schema, max_batch_bytes, by_delivery)
    )
    return build_bronze_rows(dataset, [layout], loaded_at)


def ingest(lake: Lake, bronze: DataFrame) -> Writers:
    """Append a stream of bronze rows to the bronze table."""
    return {"bronze": build_append_writer(lake.bronze, bronze)}


def curate(lake: Lake, bronze: DataFrame) -> Writers:
    """Route each row of a bronze stream to silver or quarantine. Both queries are stateless."""
    curation = lake.dataset.silver
    return {
        "silver": build_append_writer(lake.silver, curation.curate(bronze)),
        "quarantine": build_append_writer(lake.quarantine, curation.rejected(bronze)),
    }


def keep_latest_delivery(table: PeriodTable, bronze: DataFrame) -> Writers:
    """Keep only the rows with the highest ``delivery`` per period, regardless of arrival order."""
    table.create(with_batch_id(bronze, 0).schema)
    return {
        "deliveries": bronze.writeStream.foreachBatch(partial(apply_deliveries, table))
    }


def apply_deliveries(table: PeriodTable, batch: DataFrame, batch_id: int) -> None:
    """Overwrite a period for a newer delivery, append for the same one, and ignore older ones."""
    incoming = _max_delivery_by_period(batch)
    existing = _max_delivery_by_period(table.read(incoming)) if table.exists() else {}
    latest_df = batch.filter(col("delivery") == lookup_by_period(incoming))
    overwrite_periods = [
        period
        for period in incoming
        if period not in existing or incoming[period] > existing[period]
    ]
    append_periods = [
        period for period in existing if incoming[period] == existing[period]
    ]
    if overwrite_periods:
        table.replace_periods(
            with_batch_id(latest_df.filter(in_periods(overwrite_periods)), batch_id),
            overwrite_periods,
        )
    if append_periods:
        append_batch(
            table,
            latest_df.filter(in_periods(append_periods)),
            batch_id,
            append_periods,
        )


def _max_delivery_by_period(df: DataFrame) -> dict[Period, int]:
    max_delivery_df = df.groupBy(period_index()).agg(F.max("delivery"))
    return {
        Period.from_index(index): delivery
        for index, delivery in max_delivery_df.collect()
    }
