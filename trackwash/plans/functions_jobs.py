"""Jobs that expose one enrichment function over the values the cleansing job sees.

Each runs over the decoded app_track messages of a folder and returns one row
per distinct input value (or per message), so the function's behaviour can be
inspected on real data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwash.functions import (
    ab_assignments,
    calendar_parts,
    epoch_millis,
    event_time_text,
    gender_label,
    ip_to_number,
    url_parts,
)
from trackwash.operators.messages import admit_messages, dedupe_by_address
from trackwash.plans.common import APP_TOPIC, OFFSET_MINUTES, Inputs


def _distinct_messages(inputs: Inputs, columns: list[str]) -> DataFrame:
    rows = inputs.app_accepted().select("kpart", "offset", *columns)
    return dedupe_by_address(rows, ["kpart", "offset"])


def admit_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """app_track messages with a present, non-empty payload; replays repeat."""
    rows = admit_messages(Inputs(spark, folder).tables.messages, APP_TOPIC)
    return rows.select("kpart", "pos", "msg_key", "value", "ingest_time")


def dedupe_replayed_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The message log with broker replays removed: one row per (topic, kpart, pos)."""
    return dedupe_by_address(Inputs(spark, folder).tables.raw_messages)


def ip_range_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct range line with its load status (ok, bad or overlap)."""
    return Inputs(spark, folder).range_status()


def ip_to_number_job(spark: SparkSession, folder: str) -> DataFrame:
    ips = Inputs(spark, folder).app_accepted().select("ip").distinct()
    return ips.select("ip", ip_to_number(F.col("ip")).alias("ip_number"))


def ip_region_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    ips = inputs.app_accepted().select("ip").distinct()
    return inputs.lookup().lookup(ips, "ip")


def epoch_time_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    values = Inputs(spark, folder).app_accepted().select("server_time").distinct()
    parts = calendar_parts(epoch_millis(F.col("server_time")), OFFSET_MINUTES)
    return values.select("server_time", *[c.alias(k) for k, c in parts.items()])


def event_time_text_job(spark: SparkSession, folder: str) -> DataFrame:
    values = Inputs(spark, folder).app_accepted().select("et").distinct()
    return values.select("et", event_time_text(F.col("et"), OFFSET_MINUTES).alias("event_time"))


def ab_assignments_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = _distinct_messages(Inputs(spark, folder), ["ab"])
    return rows.select(
        "kpart", F.col("offset").alias("pos"),
        F.explode(ab_assignments(F.col("ab"))).alias("experiment", "val"),
    )


def gender_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = _distinct_messages(Inputs(spark, folder), ["gender"])
    return rows.select(
        "kpart", F.col("offset").alias("pos"), "gender", gender_label(F.col("gender")).alias("sex")
    )


def url_path_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    pages = Inputs(spark, folder).app_accepted().select("pg").distinct()
    parts = url_parts(F.col("pg"))
    return pages.select("pg", *[c.alias(k) for k, c in parts.items()])
