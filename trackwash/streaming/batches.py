"""Running micro-batch handlers and reading their per-batch outputs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackwash.sources.tables import read_if_written

DEFAULT_TRIGGER = "5 seconds"


def batch_path(root: str, batch_id: int) -> str:
    """A new folder for one attempt at writing a batch's output."""
    return f"{root.rstrip('/')}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one attempt of a batch into a folder of its own; nothing is ever overwritten.

    A batch replayed after a failure is written again as a second attempt;
    readers keep one successful attempt per batch id.  A failed attempt leaves
    no data files, because the output commit happens only when the write
    succeeds.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """All per-batch outputs under ``root``, one attempt per batch id (``batch_id`` is a column)."""
    rows = read_if_written(spark, root, schema)
    if rows is None:
        return None
    if "attempt" not in rows.columns:
        return rows
    chosen = rows.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return rows.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")


def start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``handler`` on every micro-batch; progress is checkpointed after it returns."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def run_available(stream: DataFrame, handler, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, then stop (used for catch-up runs and tests)."""
    query = start(stream, handler, checkpoint, available_now=True, name=name)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
