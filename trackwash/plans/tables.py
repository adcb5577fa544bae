"""Idempotent table loads.

Without a transactional table format, a merge keyed by the broker address is
an anti-join against the keys already stored followed by an append: a row
whose address is present is never written again, so replays, reruns and
loads split into pieces all leave the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trackwash.operators.filters import require_client_id
from trackwash.operators.messages import dedupe_by_address
from trackwash.plans.cleanse import CLEANSED_COLUMNS, cleanse
from trackwash.plans.common import Inputs
from trackwash.session import new_work_dir
from trackwash.sources.tables import read_if_written

CLEAN_KEY = ["kpart", "offset"]
CLEAN_PARTITIONS = ["year", "month", "day"]
DEVICE_ATTRIBUTES = ["uid", "os", "osv", "model", "mfrs", "av"]


def merge_clean_events(spark: SparkSession, table: str, rows: DataFrame) -> int:
    """Append cleansed rows whose (kpart, offset) is not yet in the day-partitioned table.

    Returns the number of rows added.
    """
    fresh = dedupe_by_address(rows.select(*CLEAN_KEY, *CLEANSED_COLUMNS), CLEAN_KEY)
    existing = read_if_written(spark, table)
    if existing is not None:
        # An address always lands in the same day partition, so only the
        # stored days that the new rows touch are read (the distinct days are
        # a handful of values, however many rows they hold).
        days = [tuple(r) for r in fresh.select(*CLEAN_PARTITIONS).distinct().collect()]
        touched = F.lit(False)
        for y, m, d in days:
            touched = touched | (
                F.col("year").eqNullSafe(y) & F.col("month").eqNullSafe(m) & F.col("day").eqNullSafe(d)
            )
        fresh = fresh.join(existing.where(touched).select(*CLEAN_KEY), CLEAN_KEY, "left_anti")
    written = Observation("clean_events_merge")
    fresh.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("append").partitionBy(
        *CLEAN_PARTITIONS
    ).parquet(table)
    return written.get["rows"]


def read_clean_events(spark: SparkSession, table: str) -> DataFrame:
    t = spark.read.parquet(table)
    return t.select(
        "kpart", "pos",
        *[F.col(c).cast("bigint").alias(c) if c in CLEAN_PARTITIONS else F.col(c)
          for c in CLEANSED_COLUMNS if c != "pos"],
    )


def clean_events_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cleansed app_track events into a fresh table and return the table."""
    inputs = Inputs(spark, folder)
    table = new_work_dir(spark, "clean_events") + "/table"
    rows = cleanse(inputs.app_accepted(), inputs.lookup(), keep=CLEAN_KEY)
    merge_clean_events(spark, table, rows)
    return read_clean_events(spark, table)


def device_profiles(rows: DataFrame) -> DataFrame:
    """Per client id: attributes of its latest message, first/last broker time and count.

    Latest is decided by (ingest_time, kpart, offset); the struct maximum is
    a partial aggregate, so a very active device is reduced map-side.
    """
    latest = F.max(F.struct("ingest_time", "kpart", "offset", *DEVICE_ATTRIBUTES))
    agg = rows.groupBy("clt").agg(
        latest.alias("l"),
        F.min("ingest_time").alias("first_seen"),
        F.max("ingest_time").alias("last_seen"),
        F.count(F.lit(1)).alias("messages"),
    )
    return agg.select(
        "clt", *[F.col(f"l.{a}").alias(a) for a in DEVICE_ATTRIBUTES], "first_seen", "last_seen", "messages"
    )


def merge_device_messages(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Append the device attributes of messages whose (kpart, offset) is not yet in the table.

    The table has one narrow row per message, so that loading a message again
    changes no count; ``device_profiles`` of the table are the current profiles.
    """
    fresh = dedupe_by_address(rows.select(*CLEAN_KEY, "ingest_time", "clt", *DEVICE_ATTRIBUTES), CLEAN_KEY)
    existing = read_if_written(spark, table)
    if existing is not None:
        fresh = fresh.join(existing.select(*CLEAN_KEY), CLEAN_KEY, "left_anti")
    fresh.write.mode("append").parquet(table)


def device_profile_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the device attributes of all app_track messages and return the profiles."""
    table = new_work_dir(spark, "device_messages") + "/table"
    merge_device_messages(spark, table, require_client_id(Inputs(spark, folder).app_accepted()))
    return device_profiles(spark.read.parquet(table))
