"""Column functions: each takes and returns ``pyspark.sql.Column`` built from
native Spark expressions, so they stay inside whole-stage code generation and
work on batch and streaming DataFrames alike."""

from trackwash.functions.ab import ab_assignments
from trackwash.functions.ip import ip_to_number
from trackwash.functions.labels import gender_label
from trackwash.functions.numbers import lenient_boolean, lenient_double, lenient_whole
from trackwash.functions.timeparts import (
    calendar_parts,
    epoch_millis,
    event_time_text,
    time_map,
)
from trackwash.functions.url import url_parts

__all__ = [
    "ab_assignments",
    "calendar_parts",
    "epoch_millis",
    "event_time_text",
    "gender_label",
    "ip_to_number",
    "lenient_boolean",
    "lenient_double",
    "lenient_whole",
    "time_map",
    "url_parts",
]
