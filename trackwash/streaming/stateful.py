"""Stateful streaming operators: event-time windows and event-id dedupe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackwash.operators.decode import accepted, decode_payloads
from trackwash.operators.messages import admit_messages
from trackwash.operators.records import parse_record, server_time_millis, with_record
from trackwash.plans.common import APP_TOPIC, WEB_TOPIC
from trackwash.spec import APP_TRACK_SCHEMA
from trackwash.streaming.batches import DEFAULT_TRIGGER, read_batches, write_batch

WINDOW = "5 minutes"


def windowed_event_counts(
    messages: DataFrame,
    topics: tuple[str, ...] = (APP_TOPIC, WEB_TOPIC),
    window: str = WINDOW,
) -> DataFrame:
    """Events per topic and event-time window, as a streaming aggregation.

    Broker replays are dropped by address.  There is no watermark, so an event
    counts however late it arrives.  The state therefore keeps every address;
    run long-lived jobs with the RocksDB state store, which holds it on disk.
    """
    rows = messages.where(F.col("topic").isin(list(topics)) & (F.length("value") > 0))
    unique = rows.dropDuplicates(["topic", "kpart", "pos"])
    parsed = with_record(unique.select("topic", "value"), "record", parse_record(F.col("value")))
    timed = parsed.where(F.col("record").isNotNull()).select(
        "topic", server_time_millis(F.col("record")).alias("ms")
    ).where(F.col("ms") > 0)
    counts = timed.groupBy("topic", F.window(F.timestamp_millis("ms"), window).alias("w")).agg(
        F.count(F.lit(1)).alias("events")
    )
    return counts.select(
        "topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events"
    )


def dedupe_events(messages: DataFrame, topic: str = APP_TOPIC) -> DataFrame:
    """Decoded events, one for each event id however far apart its copies arrive.

    The state keeps every event id; see ``windowed_event_counts``.
    """
    rows = accepted(decode_payloads(admit_messages(messages, topic), APP_TRACK_SCHEMA))
    rows = rows.where(F.col("eid") != 0).select("eid", "kpart", F.col("offset").alias("pos"), "ingest_time")
    return rows.dropDuplicates(["eid"])


class WindowedCountsStream:
    """Runs ``windowed_event_counts`` and keeps the latest complete result.

    The aggregation runs in complete mode, so every micro-batch carries the
    whole (small) window table; each one is written to its own batch folder
    and the newest folder is the current result.
    """

    def __init__(self, spark: SparkSession, root: str, window: str = WINDOW):
        self.spark = spark
        self.root = root.rstrip("/")
        self.window = window
        self.result = f"{self.root}/windows"
        self.checkpoint = f"{self.root}/checkpoint"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, self.result, batch_id)

    def start(self, messages: DataFrame, available_now: bool = False, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
        writer = (
            windowed_event_counts(messages, window=self.window)
            .writeStream.outputMode("complete")
            .foreachBatch(self.handle)
            .option("checkpointLocation", self.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
        return writer.start()

    def rows(self) -> DataFrame | None:
        batches = read_batches(self.spark, self.result)
        if batches is None:
            return None
        latest = batches.agg(F.max("batch_id")).first()[0]
        return batches.where(F.col("batch_id") == latest).drop("batch_id")


class DedupeStream:
    """Runs ``dedupe_events`` into a parquet folder with the file sink (exactly-once)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.output = f"{self.root}/events"
        self.checkpoint = f"{self.root}/checkpoint"

    def start(self, messages: DataFrame, available_now: bool = False, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
        writer = (
            dedupe_events(messages)
            .writeStream.outputMode("append")
            .format("parquet")
            .option("path", self.output)
            .option("checkpointLocation", self.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
        return writer.start()

    def rows(self) -> DataFrame | None:
        return read_batches(self.spark, self.output)
