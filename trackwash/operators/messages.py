"""Message-level operators that run before any parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDRESS = ("topic", "kpart", "pos")


def spread_partitions(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan has fewer splits.

    Parsing payloads is CPU-bound, so a log stored as a few large row groups
    would otherwise be parsed by a few tasks.  A scan that already has enough
    splits (the normal case at scale) is returned unchanged, with no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def admit_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of exactly ``topic`` whose payload is non-NULL and non-empty (blanks are admitted)."""
    return messages.where((F.col("topic") == F.lit(topic)) & (F.length("value") > 0))


def admit_topics(messages: DataFrame, topics: list[str]) -> DataFrame:
    """Messages of any of ``topics`` with a non-empty payload (one subscription, many routes)."""
    return messages.where(F.col("topic").isin(list(topics)) & (F.length("value") > 0))


def dedupe_by_address(df: DataFrame, address=ADDRESS) -> DataFrame:
    """One row per record address.

    Broker replays are exact copies of a record, so keeping any copy is exact.
    This is one hash aggregation with map-side partial dedupe; run it on the
    narrowest projection that still has the address columns.
    """
    return df.dropDuplicates(list(address))


# DuckDB statements of the same results over the message table (as view
# ``messages``); the tests run them as an independent check.
ADMITTED_MESSAGES_SQL = """
SELECT kpart, pos, msg_key, value, ingest_time FROM messages
WHERE topic = 'app_track' AND value IS NOT NULL AND length(value) > 0
"""

DISTINCT_ADDRESSES_SQL = "SELECT DISTINCT topic, kpart, pos, msg_key, value, ingest_time FROM messages"
