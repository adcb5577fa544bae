"""A/B-test payloads: ``{experiment: {"vid": ..., "val": ...}}`` to ``{experiment: val}``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackwash.functions.numbers import mark_numbers, unmark_numbers

EMPTY_STRING_MAP = "map<string,string>"


def ab_assignments(ab_text: Column) -> Column:
    """Map experiment to its assigned value as text.

    ``ab_text`` is the JSON text of the payload's ``ab`` value (an object, or
    a string that holds one).  Entries that are not objects or have no
    non-null ``val`` are skipped without affecting the others; NULL, invalid
    or non-object input gives an empty map.  Numeric and boolean values keep
    their JSON text as written.
    """
    entries = F.try_parse_json(mark_numbers(ab_text, for_variant=True)).try_cast("map<string,variant>")
    values = F.transform_values(entries, lambda _k, v: unmark_numbers(F.try_variant_get(v, "$.val", "string")))
    kept = F.map_filter(values, lambda _k, v: v.isNotNull())
    return F.coalesce(kept, F.create_map().cast(EMPTY_STRING_MAP))
