"""Decoding JSON payloads against a declared schema.

One ``from_json`` pass reads every declared top-level key as text (strings
unquoted, other values as compact JSON in input order) and flags payloads that
are not JSON objects through the corrupt-record field.  Typed keys are then
converted leniently; a typed key that holds something unconvertible rejects
the row instead of failing the batch.  Nested objects (or strings holding
one) are decoded with a second, small ``from_json`` on the parent's text.

The result keeps every row with a ``reject_reason``/``reject_field`` pair, so a
single pass feeds both the accepted output and the quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackwash.functions.numbers import lenient_boolean, lenient_double, lenient_whole, mark_numbers, unmark_numbers
from trackwash.operators.records import with_record
from trackwash.spec import FieldSpec, PayloadSchema

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
REASON = "reject_reason"
FIELD = "reject_field"
MARK = "_end_of_text"

NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
BAD_TYPE = "bad_type"

# Columns of the message that decoding carries along.  The broker offset is
# renamed ``offset`` because payloads declare their own ``pos`` key.
CARRIED = ("topic", "kpart", "offset", "msg_key", "ingest_time", "value")


def _raw_struct(schema: PayloadSchema) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def _mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _enclosed(text: Column) -> Column:
    """The text as first element of an array, before an object that holds its hash.

    Anything after a JSON value is then an error, and a text that closes the
    array itself can't have the right object at its end.
    """
    return F.concat(F.lit("["), mark_numbers(text), F.lit(f',{{"{MARK}":"'), _mark(text), F.lit('"}]'))


def _objects(text: Column, struct: T.StructType) -> Column:
    return F.from_json(_enclosed(text), T.ArrayType(struct.add(MARK, T.StringType())), STRICT_JSON)


def _sole_object(found: Column, text: Column) -> Column:
    """The first of the ``_objects`` of a text, NULL if the text is anything but one JSON object."""
    whole = (F.size(found) == 2) & (F.get(found, F.lit(1)).getField(MARK) == _mark(text))
    return F.when(whole, F.get(found, F.lit(0)))


def _child_struct(parent: FieldSpec) -> T.StructType:
    return T.StructType([T.StructField(c.name, T.StringType()) for c in parent.children])


def _convert(text: Column, spec: FieldSpec) -> Column:
    """Typed value of a key's text; NULL if it is absent, JSON null or not convertible."""
    t = spec.type_name
    if t == "Long":
        return lenient_whole(text, "bigint")
    if t == "Integer":
        return lenient_whole(text, "int")
    if t == "Boolean":
        return lenient_boolean(text)
    return lenient_double(text) if t == "Double" else text


def _or_default(value: Column, text: Column, spec: FieldSpec, options: DecodeOptions) -> Column:
    """The value, or the default of a typed key whose text is absent or JSON null."""
    if not (spec.typed and options.defaults_for_absent):
        return value
    default = F.lit(False) if spec.type_name == "Boolean" else F.lit(0).cast(spec.spark_type)
    return F.when(text.isNull(), default).otherwise(value)


@dataclass(frozen=True)
class DecodeOptions:
    """``defaults_for_absent``: absent typed keys become 0/false (True) or stay NULL (False)."""

    defaults_for_absent: bool = True


def decode_payloads(
    messages: DataFrame,
    schema: PayloadSchema,
    options: DecodeOptions = DecodeOptions(),
    carry: tuple[str, ...] = CARRIED,
) -> DataFrame:
    """Decode ``value`` into the schema's flat columns plus the reject pair.

    ``messages`` has the broker columns (``topic kpart pos msg_key value
    ingest_time``).  Rows are never dropped here: ``reject_reason`` is NULL for
    accepted rows and one of ``not_json``, ``not_object`` or ``bad_type``
    otherwise, with ``reject_field`` naming the first bad typed key.
    """
    src = messages.withColumnRenamed("pos", "offset") if "pos" in messages.columns else messages
    found = _objects(F.col("value"), _raw_struct(schema))
    carried = [c for c in carry if c in src.columns]
    # Predicates on decoded columns (client id) stay above the plan barrier
    # instead of being pushed into the scan filter, where Catalyst would inline
    # and re-run the parse.
    parsed = with_record(
        src.select(*carried, found.alias("_found")), "_raw", _sole_object(F.col("_found"), F.col("value"))
    ).drop("_found")

    def key_text(name: str) -> Column:
        return unmark_numbers(F.col("_raw").getField(name))

    # Nested parents: decode each once from its text (object or string holding one).
    parents = {f.name: _objects(key_text(f.name), _child_struct(f)) for f in schema.fields if f.nested}
    # Typed keys are converted once, for the output and for the check.
    typed = {spec.name: _convert(key_text(spec.name), spec) for spec in schema.check_order()}
    outputs = []
    for col_name, spec, parent in schema.flat_columns():
        if parent is None:
            value = F.col(f"_v_{spec.name}") if spec.name in typed else key_text(spec.name)
            outputs.append(_or_default(value, F.col("_raw").getField(spec.name), spec, options).alias(col_name))
        else:
            child_text = unmark_numbers(F.col(f"_p_{parent.name}").getField(spec.name))
            converted = _or_default(_convert(child_text, spec), child_text, spec, options)
            # An absent parent makes every child NULL, typed children too.
            outputs.append(F.when(F.col(f"_p_{parent.name}").isNotNull(), converted).alias(col_name))

    bad_type_field = F.lit(None).cast("string")
    for spec in reversed(schema.check_order()):
        bad = F.col("_raw").getField(spec.name).isNotNull() & F.col(f"_v_{spec.name}").isNull()
        bad_type_field = F.when(bad, F.lit(spec.name)).otherwise(bad_type_field)

    values = F.try_variant_get(F.try_parse_json(_enclosed(F.col("value"))), "$", "array<variant>")
    last_mark = F.try_variant_get(F.get(values, F.lit(1)), f"$.{MARK}", "string")
    one_value = (F.size(values) == 2) & (last_mark == _mark(F.col("value")))
    reason = F.when(
        F.col("_raw").isNull(), F.when(one_value, F.lit(NOT_OBJECT)).otherwise(F.lit(NOT_JSON))
    ).when(F.col("_bad_type").isNotNull(), F.lit(BAD_TYPE))
    staged = parsed.select(
        *carried,
        "_raw",
        *[p.alias(f"_p_{name}") for name, p in parents.items()],
        *[value.alias(f"_v_{name}") for name, value in typed.items()],
    )
    staged = staged.withColumns({
        **{f"_p_{name}": _sole_object(F.col(f"_p_{name}"), key_text(name)) for name in parents},
        "_bad_type": bad_type_field,
    })
    # A predicate on the reason stays above a second barrier: pushed below it,
    # it would repeat every type check.  Only flat columns cross the barrier,
    # because Catalyst loses track of struct members that do.
    flat = staged.select(*carried, *outputs, reason.alias(REASON), "_bad_type")
    return with_record(flat, REASON, F.col(REASON)).select(
        *[c for c in flat.columns if c != "_bad_type"],
        F.when(F.col(REASON) == F.lit(BAD_TYPE), F.col("_bad_type")).alias(FIELD),
    )


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col(REASON).isNull()).drop(REASON, FIELD)


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col(REASON).isNotNull())


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    """Rejected messages with their reason: ``kpart, pos, value, reason, field``."""
    return rejected(decoded).select(
        "kpart",
        F.col("offset").alias("pos"),
        "value",
        F.col(REASON).alias("reason"),
        F.col(FIELD).alias("field"),
    )


# DuckDB statements of the same decoding over the message table (as view
# ``messages``); the tests run them as an independent check.  ``typed``
# holds one row per app_track message with its fate and the typed keys the
# statements below use.

_NUMBER_PATTERN = r"'-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?'"
# DuckDB's JSON check accepts a comma before a closing bracket; JSON does not.
_TRAILING_COMMA = r"',[ \t\r\n]*[}\]]'"


def _duck_convertible(key: str, kind: str) -> str:
    t = f"json_type(value, '$.{key}')"
    s = f"json_extract_string(value, '$.{key}')"
    if kind == "Boolean":
        return f"({t} IS NULL OR {t} IN ('NULL', 'BOOLEAN') OR ({t} = 'VARCHAR' AND {s} IN ('true', 'false')))"
    return (
        f"({t} IS NULL OR {t} IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE') "
        f"OR ({t} = 'VARCHAR' AND regexp_full_match({s}, {_NUMBER_PATTERN})))"
    )


def _duck_whole(key: str) -> str:
    t = f"json_type(value, '$.{key}')"
    s = f"json_extract_string(value, '$.{key}')"
    return (
        f"CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN 0 "
        f"ELSE CAST(trunc(CAST({s} AS DECIMAL(38, 9))) AS BIGINT) END"
    )


_CHECKED = [
    ("dur", "Long"), ("eid", "Long"), ("et", "Long"), ("lt", "Long"), ("server_time", "Long"),
    ("vt", "Long"), ("gender", "Integer"), ("paid", "Boolean"), ("amount", "Double"),
]
_FIRST_BAD = "CASE " + " ".join(
    f"WHEN NOT {_duck_convertible(k, kind)} THEN '{k}'" for k, kind in _CHECKED
) + " END"

DECODED_APP_TRACK_CTE = f"""
topic_rows AS (SELECT kpart, pos, value, ingest_time FROM messages WHERE topic = 'app_track'),
parsed AS (
  SELECT *, CASE WHEN value IS NULL OR length(value) = 0 THEN 'empty'
                 WHEN NOT json_valid(value) OR regexp_matches(value, {_TRAILING_COMMA}) THEN 'not_json'
                 WHEN json_type(value) <> 'OBJECT' THEN 'not_object' END AS state
  FROM topic_rows
),
typed AS (
  SELECT kpart, pos, value, ingest_time,
         CASE WHEN state IS NOT NULL THEN state WHEN {_FIRST_BAD} IS NOT NULL THEN 'bad_type' END AS reason,
         CASE WHEN state IS NULL THEN {_FIRST_BAD} END AS field,
         CASE WHEN state IS NULL AND {_FIRST_BAD} IS NULL THEN {_duck_whole('eid')} END AS eid,
         CASE WHEN state IS NULL AND {_FIRST_BAD} IS NULL THEN json_extract_string(value, '$.clt') END AS clt,
         CASE WHEN state IS NULL AND {_FIRST_BAD} IS NULL THEN json_extract_string(value, '$.ip') END AS ip,
         CASE WHEN state IS NULL AND {_FIRST_BAD} IS NULL THEN {_duck_whole('server_time')} END AS server_time,
         CASE WHEN state IS NULL AND {_FIRST_BAD} IS NULL THEN {_duck_whole('et')} END AS et,
         CASE WHEN state IS NULL AND {_FIRST_BAD} IS NULL THEN CAST({_duck_whole('gender')} AS INTEGER) END
           AS gender,
         strftime((ingest_time AT TIME ZONE 'UTC') + INTERVAL 8 HOUR, '%Y%m%d') AS dt
  FROM parsed
)
"""

QUARANTINED_MESSAGES_SQL = f"""
WITH {DECODED_APP_TRACK_CTE}
SELECT kpart, pos, value, reason, field FROM typed WHERE reason IS NOT NULL AND reason <> 'empty'
"""

CLIENT_ID_ROWS_SQL = f"""
WITH {DECODED_APP_TRACK_CTE}
SELECT DISTINCT kpart, pos, clt FROM typed WHERE reason IS NULL AND clt IS NOT NULL AND clt <> ''
"""

_ACCEPTED = "FROM typed WHERE reason IS NULL"

IP_NUMBERS_SQL = f"""
WITH {DECODED_APP_TRACK_CTE},
ips AS (SELECT DISTINCT ip {_ACCEPTED}),
parts AS (SELECT ip, string_split(ip, '.') AS o FROM ips)
SELECT ip, CASE WHEN regexp_full_match(ip, '[0-9]{{1,3}}[.][0-9]{{1,3}}[.][0-9]{{1,3}}[.][0-9]{{1,3}}')
                 AND CAST(o[1] AS BIGINT) <= 255 AND CAST(o[2] AS BIGINT) <= 255
                 AND CAST(o[3] AS BIGINT) <= 255 AND CAST(o[4] AS BIGINT) <= 255
            THEN CAST(o[1] AS BIGINT) * 16777216 + CAST(o[2] AS BIGINT) * 65536
                 + CAST(o[3] AS BIGINT) * 256 + CAST(o[4] AS BIGINT) END AS ip_number
FROM parts
"""

SERVER_TIME_PARTS_SQL = f"""
WITH {DECODED_APP_TRACK_CTE},
v AS (SELECT DISTINCT server_time {_ACCEPTED}),
t AS (
  SELECT server_time,
         make_timestamp((CASE WHEN length(CAST(server_time AS VARCHAR)) = 10 THEN server_time * 1000
                              ELSE server_time END) * 1000) + INTERVAL 8 HOUR AS local
  FROM v
)
SELECT server_time, CAST(year(local) AS BIGINT) AS year, CAST(month(local) AS BIGINT) AS month,
       CAST(day(local) AS BIGINT) AS day, CAST(hour(local) AS BIGINT) AS hour,
       CAST(minute(local) AS BIGINT) AS minute
FROM t
"""

EVENT_TIME_TEXT_SQL = f"""
WITH {DECODED_APP_TRACK_CTE}
SELECT et, strftime(make_timestamp(et * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS event_time
FROM (SELECT DISTINCT et {_ACCEPTED})
"""

GENDER_LABELS_SQL = f"""
WITH {DECODED_APP_TRACK_CTE}
SELECT DISTINCT kpart, pos, gender,
       CASE WHEN gender IS NULL THEN NULL WHEN gender = 0 THEN '女' WHEN gender = 1 THEN '男' ELSE 'ukn' END AS sex
{_ACCEPTED}
"""

FIRST_COPY_PER_EVENT_SQL = f"""
WITH {DECODED_APP_TRACK_CTE},
distinct_rows AS (SELECT DISTINCT kpart, pos, eid, ingest_time FROM typed WHERE reason IS NULL AND eid <> 0)
SELECT eid, arg_min(kpart, (ingest_time, kpart, pos)) AS kpart, arg_min(pos, (ingest_time, kpart, pos)) AS pos,
       min(ingest_time) AS ingest_time, count(*) AS copies
FROM distinct_rows GROUP BY eid
"""
