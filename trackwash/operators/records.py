"""Schemaless records: JSON objects with data-dependent keys.

A record is a ``MAP<STRING, VARIANT>`` column, so every JSON type survives
the enrichment and the output can be written back as JSON unchanged.  Each
step maps a record to a record: it overwrites keys it sets and keeps all
others.  ``map_concat`` refuses duplicate keys, so a step first removes the
keys it is about to set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackwash.functions.ab import ab_assignments
from trackwash.functions.numbers import double_text, mark_numbers, unmark_numbers
from trackwash.functions.timeparts import DEFAULT_OFFSET_MINUTES, calendar_parts, representable
from trackwash.operators.region import RegionLookup

RECORD_TYPE = "map<string,variant>"
ADDITIONS = "_additions"
CLAIMED = "_claimed_keys"
MEMBERS = "_members"
UNTOUCHED = "_untouched"
TIME_KEYS = ("year", "month", "day", "hour", "minute")
REGION_KEYS = ("country", "province", "city")
FLATTENED_PARENTS = ("ext", "meta")
# Flattened meta members that are positions in a log file, made whole numbers.
META_NUMBERS = ("meta_pos", "meta_line_number")
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_record(value: Column) -> Column:
    """JSON text to a record; NULL unless the text is one JSON object."""
    return F.try_parse_json(value).try_cast(RECORD_TYPE)


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return variant_type(v) == F.lit("STRING")


def is_integer(v: Column) -> Column:
    return variant_type(v).isin(*_INTEGER_TYPES)


def as_text(v: Column) -> Column:
    """A string value's contents, any other value's JSON text; NULL for absent or JSON null."""
    return F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string")).when(
        is_string(v), F.try_variant_get(v, "$", "string")
    ).otherwise(F.to_json(v))


def as_object(v: Column) -> Column:
    """An object value, or a string holding one, as a record; NULL otherwise."""
    return F.coalesce(
        v.try_cast(RECORD_TYPE),
        F.when(is_string(v), parse_record(F.try_variant_get(v, "$", "string"))),
    )


def member_texts(text: Column) -> Column:
    """``key, value`` entries of a JSON object's text in input order, numbers in the values marked."""
    return F.map_entries(F.from_json(mark_numbers(text), "map<string,string>"))


def texts_of(members: Column, key: str | Column) -> Column:
    """The texts of all ``member_texts`` that have a key; of a repeated key, the last one counts."""
    name = F.lit(key) if isinstance(key, str) else key
    return F.transform(F.filter(members, lambda e: e["key"] == name), lambda e: e["value"])


def own_texts(text: Column, key: str | Column) -> Column:
    """The texts of all members of a JSON object that have a key."""
    return texts_of(member_texts(text), key)


def nested_member_texts(text: Column) -> Column:
    """The ``member_texts`` that are an object or array, or a string that may hold one."""
    def opens(e: Column) -> Column:
        return F.substring(F.ltrim(e["value"], F.lit(" \t\r\n")), 1, 1).isin("{", "[")

    return F.filter(member_texts(text), opens)


def with_record(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Replace column ``name`` with ``value``, materialised behind a plan barrier.

    Record steps read the incoming record several times; without the
    single-element explode, Catalyst would collapse consecutive projections
    and inline the whole previous step at every reference.  The value is
    computed in a projection of its own, because a wide explode interprets its
    argument where a projection compiles it.
    """
    others = [F.col(c) for c in df.columns if c != name]
    return df.select(*others, value.alias(name)).select(*others, F.explode(F.array(F.col(name))).alias(name))


def _variant_map(pairs: list[tuple[str, Column]]) -> Column:
    """Map of the non-NULL values among ``pairs``, values cast to variant."""
    m = F.create_map(*[x for k, v in pairs for x in (F.lit(k), v.cast("variant"))])
    return F.map_filter(m, lambda _k, v: v.isNotNull())


def lifted_ab(ab: Column, raw: Column) -> Column:
    """``{experiment: val}`` (as variant strings) of an A/B value, an object or a string holding one.

    A variant doesn't keep how a number was written, so an A/B value with
    numbers is read again from ``raw``, the payload it came from.
    """
    text = as_text(ab)
    written = unmark_numbers(F.element_at(own_texts(raw, "ab"), -1))
    text = F.when(text.rlike(r'"val"\s*:\s*-?[0-9]'), written).otherwise(text)
    return F.transform_values(ab_assignments(text), lambda _k, v: v.cast("variant"))


def epoch_text_millis(st: Column) -> Column:
    """Epoch milliseconds of an integer or digit-string value, else NULL.

    The text as written decides the unit: exactly 10 characters is seconds.
    """
    digits = F.when(is_integer(st), F.to_json(st)).when(
        is_string(st) & F.try_variant_get(st, "$", "string").rlike(r"^[0-9]+\z"),
        F.try_variant_get(st, "$", "string"),
    )
    epoch = digits.try_cast("bigint")
    return representable(F.when(F.length(digits) == 10, epoch * 1000).otherwise(epoch))


def server_time_millis(record: Column) -> Column:
    return epoch_text_millis(record["server_time"])


def time_additions(millis: Column, offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> Column:
    parts = calendar_parts(millis, offset_minutes)
    return F.when(
        parts["year"].isNotNull(), _variant_map([(k, parts[k]) for k in TIME_KEYS])
    ).otherwise(F.create_map().cast(RECORD_TYPE))


def _prefixer(prefix: str):
    return lambda k, _v: F.concat(F.lit(prefix), k)


def _whole_positions(k, v):
    text = as_text(v)
    return F.when(
        F.array_contains(F.array(*[F.lit(n) for n in META_NUMBERS]), k),
        F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint").cast("variant")),
    ).otherwise(v)


def flattened(parents: dict[str, Column]) -> Column:
    """``ext_*``/``meta_*`` members of the parent values; meta positions as whole numbers."""
    lifted = []
    for parent, value in parents.items():
        prefixed = F.transform_keys(as_object(value), _prefixer(parent + "_"))
        lifted.append(F.coalesce(prefixed, F.create_map().cast(RECORD_TYPE)))
    numbered = F.transform_values(F.map_concat(*lifted), _whole_positions)
    return F.map_filter(
        numbered,
        lambda k, v: v.isNotNull() | ~F.array_contains(F.array(*[F.lit(n) for n in META_NUMBERS]), k),
    )


def _keys(*names: str) -> Column:
    return F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")


def enrich_records(
    records: DataFrame,
    record: str,
    lookup: RegionLookup | None,
    steps: tuple[str, ...],
    offset_minutes: int = DEFAULT_OFFSET_MINUTES,
    raw: str = "value",
) -> DataFrame:
    """Apply the enrichment steps (in the order hoist_ab, time_parts, region, flatten) in one pass.

    Each step reads its inputs as the earlier steps left them and later steps
    win on a shared key, exactly as if the steps ran one after another; but
    the record map is rebuilt once instead of once per step.  ``raw`` names the
    column of the payload that the record was parsed from.
    """
    rec = F.col(record)
    empty = F.create_map().cast(RECORD_TYPE)
    if "hoist_ab" in steps:
        records = with_record(records, "_lift", lifted_ab(rec["ab"], F.col(raw)))
        lift = F.col("_lift")
    else:
        lift = empty

    def after_lift(key: str) -> Column:
        return F.coalesce(lift[key], rec[key]) if "hoist_ab" in steps else rec[key]

    staged = with_record(
        records,
        "_st",
        F.struct(
            lift.alias("lift"),
            epoch_text_millis(after_lift("server_time")).alias("ms"),
            after_lift("ip").alias("ip"),
            after_lift("ext").alias("ext"),
            after_lift("meta").alias("meta"),
        ),
    )
    st = F.col("_st")
    if "region" in steps:
        names = {k: f"_rec_{k}" for k in REGION_KEYS}
        staged = lookup.lookup(staged.withColumn("_rec_ip", as_text(st["ip"])), "_rec_ip", names)
        ip = st["ip"]
        cip = F.when(ip.isNotNull() & ~F.is_variant_null(ip), ip)
        region_add = F.map_filter(
            F.create_map(
                F.lit("cip"), cip,
                *[x for k in REGION_KEYS for x in (F.lit(k), F.col(names[k]).cast("variant"))],
            ),
            lambda _k, v: v.isNotNull(),
        )
        region_keys = _keys("cip", *REGION_KEYS)
    else:
        region_add, region_keys = empty, _keys()
    time_add = time_additions(st["ms"], offset_minutes) if "time_parts" in steps else empty
    if "flatten" in steps:
        flat_add = flattened({"ext": st["ext"], "meta": st["meta"]})
        flat_keys = F.array_union(F.map_keys(flat_add), _keys(*FLATTENED_PARENTS))
    else:
        flat_add, flat_keys = empty, _keys()
    lift_add = st["lift"]
    lift_keys = F.when(
        F.size(lift_add) > 0, F.array_union(F.map_keys(lift_add), _keys("ab"))
    ).otherwise(_keys())
    # Materialise the additions and the key sets each later step claims, so
    # the map_filter lambdas below read plain columns instead of
    # re-evaluating these expressions for every entry of the record.
    later_flat = flat_keys
    later_region = F.array_union(region_keys, later_flat)
    later_time = F.array_union(F.map_keys(time_add), later_region)
    staged = with_record(
        staged,
        "_add",
        F.struct(
            lift_add.alias("lift"), time_add.alias("time"), region_add.alias("region"),
            flat_add.alias("flat"), F.array_union(lift_keys, later_time).alias("k_all"),
            later_time.alias("k_time"), later_region.alias("k_region"), later_flat.alias("k_flat"),
        ),
    )
    add = F.col("_add")

    def minus(m: Column, drop: Column) -> Column:
        return F.map_filter(m, lambda k, _v: ~F.array_contains(drop, k))

    # The additions are small maps, so filtering them with a lambda is cheap;
    # the record itself is only filtered when the final map is asked for.
    additions = F.map_concat(
        minus(add["lift"], add["k_time"]),
        minus(add["time"], add["k_region"]),
        minus(add["region"], add["k_flat"]),
        add["flat"],
    )
    extra = [c for c in staged.columns if c.startswith("_rec_") or c in ("_st", "_lift")]
    return staged.select(
        *[c for c in staged.columns if c not in extra and c != "_add"],
        additions.alias(ADDITIONS),
        add["k_all"].alias(CLAIMED),
    )


def finish_records(parts: DataFrame, record: str) -> DataFrame:
    """Final records from ``enrich_records`` output: claimed keys replaced by the additions."""
    rec = F.col(record)
    kept = F.map_filter(rec, lambda k, _v: ~F.array_contains(F.col(CLAIMED), k))
    final = F.map_concat(kept, F.col(ADDITIONS))
    return with_record(parts, record, final).drop(ADDITIONS, CLAIMED)


def enriched_entries(parts: DataFrame, record: str, keep: list[str], raw: str) -> DataFrame:
    """``field, _v`` rows of the enriched records, without rebuilding each record map.

    Each row also has the ``nested_member_texts`` of its payload ``raw``, and
    whether it is the payload's own entry rather than one that a step added.

    The record's own entries come first in one array, the additions after
    them; an own entry whose key a step claimed is dropped by position.  This
    is a code-generated filter, where rebuilding the map would run a lambda
    for every entry of every record.
    """
    # One row a message first: what stands beside the explode is computed, and its columns copied, for every entry.
    staged = parts.select(
        *keep, F.size(F.col(record)).alias("_own"), F.col(CLAIMED).alias("_claimed"),
        nested_member_texts(F.col(raw)).alias(MEMBERS),
        F.map_entries(F.col(record)).alias("_entries"), F.map_entries(F.col(ADDITIONS)).alias("_added"),
    )
    exploded = staged.select(
        *keep, "_own", "_claimed", MEMBERS, F.posexplode(F.concat("_entries", "_added")).alias("_i", "_e")
    )
    own_claimed = (F.col("_i") < F.col("_own")) & F.array_contains(F.col("_claimed"), F.col("_e.key"))
    return exploded.where(~own_claimed).select(
        *keep, MEMBERS, (F.col("_i") < F.col("_own")).alias(UNTOUCHED),
        F.col("_e.key").alias("field"), F.col("_e.value").alias("_v"),
    )


def _text_in_order(members: Column, field: Column, json_text: Column) -> Column:
    """The text of an object or array as the payload has it, members in input order; NULL if it isn't there.

    ``members`` are the payload's ``nested_member_texts``.

    The field may be the payload's own, a member of a flattened parent (which
    may be a string holding an object) or the copy of ``ip``.  The text counts
    only if it has the same value as ``json_text``, because a step may have
    replaced the field.
    """
    def same(texts: Column) -> Column:
        plain = F.transform(texts, lambda text: unmark_numbers(text, shortest=True))
        return F.get(F.filter(plain, lambda text: F.to_json(F.try_parse_json(text)) == json_text), F.lit(0))

    places = [F.when(field == "cip", same(texts_of(members, "ip")))]
    for parent in FLATTENED_PARENTS:
        inside = own_texts(unmark_numbers(F.element_at(texts_of(members, parent), -1)), F.substr(field, F.lit(len(parent) + 2)))
        places.append(F.when(field.startswith(parent + "_"), same(inside)))
    return F.coalesce(*places, same(texts_of(members, field)))


def record_fields(
    records: DataFrame, record: str, keep: list[str], raw: str | None = None, entries: DataFrame | None = None
) -> DataFrame:
    """One row per record key whose value is not JSON null: field, json_type, value text.

    Strings are written raw, integers as digits, other numbers as the
    shortest round-trip decimal, booleans as ``true``/``false``, objects and
    arrays as compact JSON.  ``raw`` names the original payload column, used
    to keep members of untouched objects in their input order.  ``entries``
    may give the ``field, _v`` rows directly (see ``enriched_entries``).
    """
    if entries is None:
        members = [nested_member_texts(F.col(raw)).alias(MEMBERS)] if raw else []
        staged = records.select(*keep, *members, record)
        exploded = staged.select(*keep, *[MEMBERS for _ in members], F.explode(F.col(record)).alias("field", "_v"))
    else:
        exploded = entries
    v = F.col("_v")
    t = variant_type(v)
    json_type = (
        F.when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )
    json_text = F.to_json(v)
    nested_text = F.coalesce(_text_in_order(F.col(MEMBERS), F.col("field"), json_text), json_text) if raw else json_text
    if raw and entries is not None:
        # The only text of an untouched field needs no comparison with its value.
        own = texts_of(F.col(MEMBERS), F.col("field"))
        nested_text = F.when(
            F.col(UNTOUCHED) & (F.size(own) == 1), unmark_numbers(F.get(own, F.lit(0)), shortest=True)
        ).otherwise(nested_text)
    # A whole number too large for a long is kept as a decimal without a fraction.
    large = t.startswith("DECIMAL") & json_text.rlike(r"^-?[0-9]{19,}\z")
    text = (
        F.when(t == "STRING", F.try_variant_get(v, "$", "string"))
        .when(t.isin(*_INTEGER_TYPES) | (t == "BOOLEAN") | large, json_text)
        .when(t.startswith("OBJECT") | t.startswith("ARRAY"), nested_text)
        .otherwise(double_text(F.try_variant_get(v, "$", "double")))
    )
    return exploded.where(~F.is_variant_null(v)).select(
        *keep, "field", json_type.alias("json_type"), text.alias("value")
    )
