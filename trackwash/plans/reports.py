"""Reports over decoded and cleansed events.

All of them start from distinct messages (one row per broker address), narrow
to the columns they need before the dedupe shuffle, and aggregate with
map-side partial aggregation, so a hot user or address collapses early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackwash.functions import ab_assignments, calendar_parts, epoch_millis
from trackwash.functions.url import url_path
from trackwash.operators.messages import admit_topics, dedupe_by_address
from trackwash.operators.records import is_string, parse_record, with_record
from trackwash.operators.topk import top_k_with_ties
from trackwash.plans.cleanse import cleansed_distinct
from trackwash.plans.common import APP_TOPIC, OFFSET_MINUTES, WEB_TOPIC, Inputs
from trackwash.spec import SHIPPED_SCHEMA

SESSION_GAP_MS = 30 * 60 * 1000
# Relative standard deviation asked of the distinct-count sketches.
SKETCH_RSD = 0.01
PERCENTILE_ACCURACY = 10_000


def day_text(year: Column, month: Column, day: Column) -> Column:
    """``yyyyMMdd`` from calendar parts."""
    return F.concat(
        F.lpad(year.cast("string"), 4, "0"),
        F.lpad(month.cast("string"), 2, "0"),
        F.lpad(day.cast("string"), 2, "0"),
    )


def local_day(ts: Column, offset_minutes: int = OFFSET_MINUTES) -> Column:
    """``yyyyMMdd`` of a timestamp at the fixed offset."""
    p = calendar_parts(F.unix_millis(ts), offset_minutes)
    return day_text(p["year"], p["month"], p["day"])


def _distinct_decoded(inputs: Inputs, columns: list[str]) -> DataFrame:
    rows = inputs.app_accepted().select("kpart", "offset", *columns)
    return dedupe_by_address(rows, ["kpart", "offset"])


def _cleansed_day(inputs: Inputs, columns: list[str]) -> DataFrame:
    rows = cleansed_distinct(inputs, ["year", "month", "day", *columns])
    return rows.withColumn("dt", day_text(F.col("year"), F.col("month"), F.col("day")))


def dedupe_events_by_eid_job(spark: SparkSession, folder: str) -> DataFrame:
    """First copy (by broker time, then partition, then offset) of each event id, with its copy count."""
    rows = _distinct_decoded(Inputs(spark, folder), ["eid", "ingest_time"]).where(F.col("eid") != 0)
    first = F.min(F.struct("ingest_time", "kpart", "offset"))
    agg = rows.groupBy("eid").agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
    return agg.select(
        "eid", F.col("f.kpart").alias("kpart"), F.col("f.offset").alias("pos"),
        F.col("f.ingest_time").alias("ingest_time"), "copies",
    )


def events_by_region_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = cleansed_distinct(Inputs(spark, folder), ["country", "year", "month", "day", "hour", "uid"])
    return rows.groupBy("country", "year", "month", "day", "hour").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("uid").alias("users")
    )


def _assignments(inputs: Inputs) -> DataFrame:
    rows = _distinct_decoded(inputs, ["uid", "ab"])
    return rows.select("uid", F.explode(ab_assignments(F.col("ab"))).alias("experiment", "val"))


def ab_exposure_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return _assignments(Inputs(spark, folder)).groupBy("experiment", "val").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("uid").alias("users")
    )


def ab_variant_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = _assignments(Inputs(spark, folder)).where(F.col("uid").isNotNull())
    agg = rows.groupBy("uid", "experiment").agg(F.array_sort(F.collect_set("val")).alias("vals"))
    return agg.where(F.size("vals") > 1).select(
        "uid", "experiment", F.size("vals").cast("bigint").alias("n_variants"),
        F.array_join("vals", ",").alias("variants"),
    )


def late_arrival_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per broker day at UTC+8: how far broker time trails the server receive time."""
    rows = _distinct_decoded(Inputs(spark, folder), ["server_time", "ingest_time"]).where(
        F.col("server_time") > 0
    )
    received_us = epoch_millis(F.col("server_time")) * 1000
    lag = (F.unix_micros("ingest_time") - received_us) / 1_000_000.0
    staged = rows.select(local_day(F.col("ingest_time")).alias("dt"), lag.alias("lag"))
    return staged.groupBy("dt").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lag") > 3600).alias("late"),
        F.count_if(F.col("lag") < 0).alias("early"),
        F.max("lag").alias("max_lag_seconds"),
    )


def top_users_by_messages_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Heaviest senders over both tracking topics, every user tied at the cut kept."""
    messages = Inputs(spark, folder).tables.raw_messages
    rows = dedupe_by_address(
        admit_topics(messages, [APP_TOPIC, WEB_TOPIC]).select("topic", "kpart", "pos", "value")
    )
    rec = with_record(rows, "record", parse_record(F.col("value")))
    uid = F.col("record")["uid"]
    users = rec.where(F.col("record").isNotNull() & is_string(uid)).select(
        F.try_variant_get(uid, "$", "string").alias("uid")
    )
    counts = users.groupBy("uid").agg(F.count(F.lit(1)).alias("messages"))
    top = top_k_with_ties(counts, "messages", k, key=["uid"])
    return top.select("uid", "messages", F.col("rank").cast("int"))


def top_pages_per_day_job(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    rows = _cleansed_day(Inputs(spark, folder), ["pg"])
    pages = rows.select("dt", url_path(F.col("pg")).alias("page")).where(F.col("page").isNotNull())
    views = pages.groupBy("dt", "page").agg(F.count(F.lit(1)).alias("views"))
    top = top_k_with_ties(views, "views", k, key=["page"], group=["dt"])
    return top.select("dt", "page", "views", F.col("rank").cast("int"))


def unknown_region_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = _cleansed_day(Inputs(spark, folder), ["country"])
    agg = rows.groupBy("dt").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("country") == "unknown").alias("unknown_events"),
    )
    return agg.withColumn("unknown_share", F.col("unknown_events") / F.col("events"))


def daily_active_users_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = _cleansed_day(Inputs(spark, folder), ["uid", "clt"])
    return rows.groupBy("dt").agg(
        F.count_distinct("uid").alias("users"), F.count_distinct("clt").alias("devices")
    )


def approx_daily_active_users_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = _cleansed_day(Inputs(spark, folder), ["uid"])
    return rows.groupBy("dt").agg(
        F.approx_count_distinct("uid", SKETCH_RSD).cast("double").alias("users_approx")
    )


def approx_distinct_ips_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = cleansed_distinct(Inputs(spark, folder), ["country", "ip"])
    return rows.groupBy("country").agg(
        F.approx_count_distinct("ip", SKETCH_RSD).cast("double").alias("ips_approx")
    )


def approx_dur_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = cleansed_distinct(Inputs(spark, folder), ["act", "dur"]).where(F.col("dur") > 0)
    agg = rows.groupBy("act").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("dur", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("p"),
    )
    return agg.select(
        "act", "n", *[F.col("p")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def sessions(events: DataFrame, user: str, millis: str, gap_ms: int = SESSION_GAP_MS, first: tuple = ()) -> DataFrame:
    """Split each user's events into sessions separated by gaps longer than ``gap_ms``.

    Events are first pre-aggregated into slots of ``gap_ms``: two events in
    one slot are less than a gap apart, so a slot never straddles a session
    boundary.  Only the slot table (bounded by users times elapsed time, not
    by event volume) is ordered per user, which keeps a hot user cheap.

    ``first`` names columns to take from each session's first event; they also
    decide, in their order, between events of the same instant.
    """
    opening = [F.min(F.struct(millis, *first)).alias("_opening")] if first else []
    slots = events.groupBy(user, F.floor(F.col(millis) / gap_ms).alias("_slot")).agg(
        F.min(millis).alias("_first"), F.max(millis).alias("_last"), F.count(F.lit(1)).alias("_n"), *opening
    )
    w = Window.partitionBy(user).orderBy("_slot")
    starts = slots.withColumn(
        "_new",
        F.coalesce((F.col("_first") - F.lag("_last").over(w)) > gap_ms, F.lit(True)).cast("int"),
    ).withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    found = starts.groupBy(user, "_session").agg(
        F.timestamp_millis(F.min("_first")).alias("session_start"),
        F.timestamp_millis(F.max("_last")).alias("session_end"),
        F.sum("_n").alias("events"),
        *([F.min("_opening").alias("_opening")] if first else []),
    )
    return found.select(
        user, "session_start", "session_end", "events", *[F.col(f"_opening.{c}").alias(c) for c in first]
    )


def user_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = cleansed_distinct(Inputs(spark, folder), ["uid", "server_time"]).where(
        F.col("uid").isNotNull() & (F.col("server_time") > 0)
    )
    events = rows.select("uid", epoch_millis(F.col("server_time")).alias("ms"))
    return sessions(events.where("ms is not null"), "uid", "ms").select("uid", "session_start", "session_end", "events")


def _distinct_records(inputs: Inputs) -> DataFrame:
    rows = dedupe_by_address(
        admit_topics(inputs.tables.raw_messages, [APP_TOPIC]).select(
            "topic", "kpart", "pos", "value", "ingest_time"
        )
    )
    rec = with_record(rows, "record", parse_record(F.col("value")))
    return rec.where(F.col("record").isNotNull())


def undeclared_key_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level keys outside the shipped schema: how many records carry each, first and last seen."""
    declared = SHIPPED_SCHEMA.top_level_names
    rec = _distinct_records(Inputs(spark, folder))
    keys = rec.select("ingest_time", F.explode(F.map_keys("record")).alias("key_name"))
    extra = keys.where(~F.col("key_name").isin(declared))
    return extra.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("ingest_time").alias("first_seen"),
        F.max("ingest_time").alias("last_seen"),
    )


def field_null_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per shipped top-level key: records total, absent, JSON null and empty string."""
    declared = SHIPPED_SCHEMA.top_level_names
    rec = _distinct_records(Inputs(spark, folder))
    aggs = [F.count(F.lit(1)).alias("total")]
    for i, k in enumerate(declared):
        v = F.col("record")[k]
        aggs += [
            F.count_if(v.isNull()).alias(f"a{i}"),
            F.count_if(F.is_variant_null(v)).alias(f"n{i}"),
            F.count_if(is_string(v) & (F.try_variant_get(v, "$", "string") == "")).alias(f"e{i}"),
        ]
    one = rec.agg(*aggs)
    rows = F.explode(
        F.array(*[
            F.struct(
                F.lit(k).alias("key_name"), F.col("total").alias("total"),
                F.col(f"a{i}").alias("absent"), F.col(f"n{i}").alias("json_null"),
                F.col(f"e{i}").alias("empty"),
            )
            for i, k in enumerate(declared)
        ])
    )
    return one.select(rows.alias("r")).select("r.*")

