"""Helpers for starting the streaming queries that maintain lake tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakemart.sources.lake import Lake, Table

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def for_each_batch(
    lake: Lake,
    table: Table,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call `write_batch` with each micro-batch and its ID, resuming from the table's checkpoint."""
    checkpoint_path = lake.path(
        Table("transient", f"{table.layer}-{table.name}-progress")
    )
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_path
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.foreachBatch(write_batch).trigger(**trigger).start()


def write_stream_totals(
    lake: Lake,
    table: Table,
    totals_df: DataFrame,
    every: str | None,
    state_partitions: int = 2,
) -> StreamingQuery:
    """Overwrite the table with a low-cardinality aggregation after each micro-batch.

    Spark keeps one state store per shuffle partition and commits them all in every batch, so the
    query runs in an isolated session with fewer shuffle partitions.
    """

    def overwrite_table(batch_df: DataFrame, _batch_id: int) -> None:
        lake.write(batch_df, table)

    isolated_df = _in_isolated_session(
        totals_df, {_SHUFFLE_PARTITIONS: str(state_partitions)}
    )
    return for_each_batch(lake, table, isolated_df, overwrite_table, every, "complete")


def _in_isolated_session(df: DataFrame, conf_overrides: dict[str, str]) -> DataFrame:
    spark = df.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    session = spark.newSession()
    for key, value in (spark.conf.getAll | conf_overrides).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
