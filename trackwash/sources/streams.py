"""Streaming sources and sinks of the message log.

Production jobs subscribe to broker topics (``kafka_messages``); the same
transformations run on a file stream with the message-log columns, which is
how they are exercised without a broker.  Both produce the columns
``topic kpart pos msg_key value ingest_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwash.sources.tables import MESSAGE_SCHEMA

# Producer settings of the output topics: snappy, 64 KiB batches.
PRODUCER_OPTIONS = {"kafka.compression.type": "snappy", "kafka.batch.size": "65536"}


def subscription(topics: str | list[str]) -> str:
    """De-duplicated, comma-separated topic list, order kept."""
    items = topics.split(",") if isinstance(topics, str) else list(topics)
    seen: list[str] = []
    for t in (x.strip() for x in items):
        if t and t not in seen:
            seen.append(t)
    return ",".join(seen)


def kafka_source_options(bootstrap: str, topics, starting_offsets: str = "earliest", **extra) -> dict:
    return {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": subscription(topics),
        "startingOffsets": starting_offsets,
        **extra,
    }


def kafka_messages(spark: SparkSession, bootstrap: str, topics, **options) -> DataFrame:
    """Broker records as message-log rows: payloads and keys read as strings."""
    raw = spark.readStream.format("kafka").options(**kafka_source_options(bootstrap, topics, **options)).load()
    return raw.select(
        "topic",
        F.col("partition").alias("kpart"),
        F.col("offset").alias("pos"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ingest_time"),
    )


def file_messages(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """A folder of message-log parquet files as a stream; new files form new batches.

    A batch has fixed costs, so a folder of many small files is better limited by bytes than by files.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def write_kafka(messages: DataFrame, bootstrap: str) -> None:
    """Write ``topic, msg_key, value`` rows to their topics (batch write)."""
    out = messages.select("topic", F.col("msg_key").alias("key"), "value")
    out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap).options(**PRODUCER_OPTIONS).save()
