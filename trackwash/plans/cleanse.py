"""The configured-schema cleansing job and its side outputs.

Messages of the input topic are admitted, decoded against the declared
schema (rejects go to a quarantine), rows without a client id are dropped,
and each row gains its region, calendar parts of ``server_time``, the A/B
assignment map, a text event time and flattened ``ext``/``meta`` fields.
The 59 output columns are written as one keyless JSON message per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwash.functions import (
    ab_assignments,
    calendar_parts,
    epoch_millis,
    event_time_text,
    lenient_whole,
)
from trackwash.operators.decode import FIELD, REASON, quarantine_rows
from trackwash.operators.filters import require_client_id
from trackwash.operators.messages import dedupe_by_address
from trackwash.operators.region import RegionLookup
from trackwash.plans.common import APP_OUTPUT_TOPIC, OFFSET_MINUTES, Inputs
from trackwash.spec import APP_TRACK_SCHEMA

# Output columns of the cleansing job, in output order.
CLEANSED_COLUMNS = (
    "uid clt et event_time lt eid itemid su sc sty ip kv tz api dur prd os isp mfrs model mac "
    "idfa dssid imeis andid uuid lty ab act ac an av blk dname idfv net osv pg pos ssid vt "
    "ext_label ext_schema ext_reserved ua server_time request_method country province city "
    "year month day hour minute meta_file_name meta_pos meta_line_number meta_host"
).split()

ADDRESS_COLUMNS = ["topic", "kpart", "offset", "ingest_time"]


def decoded_columns() -> list[str]:
    return [name for name, _, _ in APP_TRACK_SCHEMA.flat_columns()]


def cleansed_columns(offset_minutes: int = OFFSET_MINUTES) -> list[Column]:
    """The 59 output columns, from decoded events with the region of their ``ip``."""
    derived = {
        "event_time": event_time_text(F.col("et"), offset_minutes),
        "ab": ab_assignments(F.col("ab")),
        "ext_label": F.col("ext__label"),
        "ext_schema": F.col("ext__schema"),
        "ext_reserved": F.col("ext__reserved"),
        "meta_file_name": F.col("meta__file_name"),
        "meta_host": F.col("meta__host"),
        "meta_pos": lenient_whole(F.col("meta__pos")),
        "meta_line_number": lenient_whole(F.col("meta__line_number")),
        **calendar_parts(epoch_millis(F.col("server_time")), offset_minutes),
    }
    return [derived[c].alias(c) if c in derived else F.col(c) for c in CLEANSED_COLUMNS]


def cleanse(
    events: DataFrame,
    lookup: RegionLookup,
    offset_minutes: int = OFFSET_MINUTES,
    keep: list[str] | None = None,
) -> DataFrame:
    """Accepted decoded events to the 59 cleansed columns (plus ``keep`` columns first)."""
    keep = [c for c in (keep if keep is not None else ADDRESS_COLUMNS) if c in events.columns]
    located = lookup.lookup(require_client_id(events), "ip")
    return located.select(*keep, *cleansed_columns(offset_minutes))


def encode_messages(rows: DataFrame, topic: str, columns: list[str]) -> DataFrame:
    """One keyless JSON message per row: NULL columns are omitted, maps become objects."""
    return rows.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("string").alias("msg_key"),
        F.to_json(F.struct(*columns)).alias("value"),
    )


# Jobs over a data folder -------------------------------------------------


def decode_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct app_track messages that decode: their address (``kpart, msg_pos``) and typed flat columns."""
    inputs = Inputs(spark, folder)
    rows = dedupe_by_address(inputs.app_accepted(), ["kpart", "offset"])
    return rows.select("kpart", F.col("offset").alias("msg_pos"), *decoded_columns())


def require_client_id_job(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    rows = require_client_id(inputs.app_accepted().select("kpart", "offset", "clt"))
    return dedupe_by_address(rows, ["kpart", "offset"]).select(
        "kpart", F.col("offset").alias("pos"), "clt"
    )


def quarantine_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable app_track messages with the reason, one row per message copy."""
    return quarantine_rows(Inputs(spark, folder).app_decoded())


def cleanse_events_job(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return cleanse(inputs.app_accepted(), inputs.lookup(), keep=[])


def cleansed_distinct(inputs: Inputs, columns: list[str]) -> DataFrame:
    """Cleansed values of each distinct app_track message, narrowed to ``columns`` before dedupe."""
    rows = cleanse(inputs.app_accepted(), inputs.lookup(), keep=["kpart", "offset", "ingest_time"])
    narrow = rows.select("kpart", "offset", *[c for c in columns if c not in ("kpart", "offset")])
    return dedupe_by_address(narrow, ["kpart", "offset"])


def passthrough_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded rows forwarded unchanged to the output topic (no SQL configured)."""
    rows = Inputs(spark, folder).app_accepted()
    return rows.select(F.lit(APP_OUTPUT_TOPIC).alias("topic"), *decoded_columns())


def route_output_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    return encode_messages(cleanse_events_job(spark, folder), APP_OUTPUT_TOPIC, CLEANSED_COLUMNS)


def reject_reasons_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined app_track messages per broker day at UTC+8, reason and first bad field."""
    from trackwash.plans.reports import local_day

    decoded = Inputs(spark, folder).app_decoded()
    rows = decoded.where(F.col(REASON).isNotNull()).select(
        local_day(F.col("ingest_time")).alias("dt"),
        F.col(REASON).alias("reason"),
        F.col(FIELD).alias("field"),
    )
    return rows.groupBy("dt", "reason", "field").agg(F.count(F.lit(1)).alias("messages"))
