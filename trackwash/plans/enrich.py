"""The schemaless enrichment job.

Each JSON-object payload of the input topic is enriched in place: A/B
entries are hoisted, calendar parts of ``server_time`` and the region of
``ip`` are added, and ``ext``/``meta`` are flattened.  Unknown keys and JSON
types survive, and each record is written back as one JSON message.  There
is no schema and no client-id filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwash.operators.messages import admit_messages, dedupe_by_address
from trackwash.operators.records import (
    enrich_records,
    enriched_entries,
    finish_records,
    parse_record,
    record_fields,
    with_record,
)
from trackwash.operators.region import RegionLookup
from trackwash.plans.common import APP_OUTPUT_TOPIC, APP_TOPIC, OFFSET_MINUTES, Inputs

STEPS = ("hoist_ab", "time_parts", "region", "flatten")


def parsed_records(messages: DataFrame, topic: str = APP_TOPIC) -> DataFrame:
    """Admitted messages of ``topic`` whose payload is a JSON object, with a ``record`` column."""
    rows = with_record(admit_messages(messages, topic), "record", parse_record(F.col("value")))
    return rows.where(F.col("record").isNotNull())


def enrich(
    records: DataFrame,
    lookup: RegionLookup | None,
    steps: tuple[str, ...] = STEPS,
    offset_minutes: int = OFFSET_MINUTES,
) -> DataFrame:
    """Apply the enrichment steps to the ``record`` column (always in the order of ``STEPS``)."""
    return finish_records(enrich_parts(records, lookup, steps, offset_minutes), "record")


def enrich_parts(
    records: DataFrame,
    lookup: RegionLookup | None,
    steps: tuple[str, ...] = STEPS,
    offset_minutes: int = OFFSET_MINUTES,
) -> DataFrame:
    """The records with each step's additions and claimed keys, before the maps are merged."""
    unknown = set(steps) - set(STEPS)
    if unknown:
        raise ValueError(f"unknown enrichment steps {sorted(unknown)}")
    return enrich_records(records, "record", lookup, tuple(s for s in STEPS if s in steps), offset_minutes)


def encode_records(records: DataFrame, topic: str = APP_OUTPUT_TOPIC, key: str | None = None) -> DataFrame:
    """Records as JSON messages (JSON nulls omitted); keyless unless ``key`` names a column."""
    no_nulls = F.map_filter(F.col("record"), lambda _k, v: ~F.is_variant_null(v))
    return records.select(
        F.lit(topic).alias("topic"),
        (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("msg_key"),
        F.to_json(no_nulls).alias("value"),
    )


def _record_job(spark: SparkSession, folder: str, steps: tuple[str, ...]) -> DataFrame:
    inputs = Inputs(spark, folder)
    # The address dedupe shuffles before the parse, so the raw scan is spread by it.
    messages = dedupe_by_address(inputs.tables.raw_messages.select("topic", "kpart", "pos", "value"))
    parts = enrich_parts(parsed_records(messages), inputs.lookup() if "region" in steps else None, steps)
    keep = ["kpart", "pos"]
    entries = enriched_entries(parts, "record", keep, raw="value")
    return record_fields(parts, "record", keep, raw="value", entries=entries)


def enrich_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return _record_job(spark, folder, STEPS)


def record_hoist_ab_job(spark: SparkSession, folder: str) -> DataFrame:
    return _record_job(spark, folder, ("hoist_ab",))


def record_time_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    return _record_job(spark, folder, ("time_parts",))


def record_region_job(spark: SparkSession, folder: str) -> DataFrame:
    return _record_job(spark, folder, ("region",))


def record_flatten_job(spark: SparkSession, folder: str) -> DataFrame:
    return _record_job(spark, folder, ("flatten",))


def enriched_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The job's output messages: one JSON message per JSON-object payload copy."""
    inputs = Inputs(spark, folder)
    records = enrich(parsed_records(inputs.tables.messages), inputs.lookup())
    return encode_records(records)
