"""The enrichment functions as SQL functions, for configured Spark SQL.

``register_sql_functions`` creates session-scoped SQL functions with SQL
bodies, so configured SQL text (and rules naming these functions) can call
them by name; they are inlined into the plan like built-ins and need no
Python worker.  It also registers ``ip_region_buckets``, the usable ranges
exploded over address buckets, for the broadcast range join that configured
SQL should use.  ``parse_region`` itself is provided for compatibility: its
correlated range subquery is planned as a nested loop over distinct
addresses, so keep it to small inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwash.operators.region import DEFAULT_SHIFT, RANGE_COLUMNS

RANGE_VIEW = "ip_region_buckets"
IPV4_SQL = r"'^[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}\\z'"


def _octet(i: int) -> str:
    return f"try_cast(split(ip, '[.]')[{i}] AS BIGINT)"


def _ip_number_sql() -> str:
    octets = [_octet(i) for i in range(4)]
    valid = " AND ".join(f"{o} <= 255" for o in octets)
    number = f"{octets[0]} * 16777216 + {octets[1]} * 65536 + {octets[2]} * 256 + {octets[3]}"
    return f"CASE WHEN ip RLIKE {IPV4_SQL} AND {valid} THEN {number} END"


def sql_functions(offset_minutes: int = 480, shift: int = DEFAULT_SHIFT) -> dict[str, str]:
    """Function name to ``(parameters) RETURNS type RETURN body`` text."""
    offset_ms = offset_minutes * 60_000
    local = f"CASE WHEN try_add(ms, {offset_ms}) BETWEEN -62135596800000 AND 253402300799999 THEN try_add(ms, {offset_ms}) END"
    return {
        "ip_number": f"(ip STRING) RETURNS BIGINT RETURN {_ip_number_sql()}",
        "ip_bucket": f"(ip STRING) RETURNS BIGINT RETURN shiftright(ip_number(ip), {shift})",
        "epoch_millis": "(epoch BIGINT) RETURNS BIGINT RETURN "
        "CASE WHEN length(cast(epoch AS STRING)) = 10 THEN epoch * 1000 ELSE epoch END",
        "local_millis": f"(ms BIGINT) RETURNS BIGINT RETURN {local}",
        "local_date": "(local BIGINT) RETURNS DATE RETURN date_add(DATE'1970-01-01', "
        "try_cast(floor((local - pmod(local, 86400000)) / 86400000) AS INT))",
        "time_parts_at": "(local BIGINT, epoch BIGINT) RETURNS MAP<STRING, BIGINT> RETURN "
        "CASE WHEN local IS NOT NULL AND epoch IS NOT NULL THEN map("
        "'time', epoch, 'year', CAST(year(local_date(local)) AS BIGINT), "
        "'month', CAST(month(local_date(local)) AS BIGINT), 'day', CAST(day(local_date(local)) AS BIGINT), "
        "'hour', CAST(floor(pmod(local, 86400000) / 3600000) AS BIGINT), "
        "'minute', CAST(floor(pmod(local, 3600000) / 60000) AS BIGINT)) END",
        "parse_time": "(epoch BIGINT) RETURNS MAP<STRING, BIGINT> RETURN "
        "time_parts_at(local_millis(epoch_millis(epoch)), epoch)",
        "event_time_text": "(ms BIGINT) RETURNS STRING RETURN concat(CAST(local_date(local_millis(ms)) AS STRING), ' ', "
        "lpad(CAST(floor(pmod(local_millis(ms), 86400000) / 3600000) AS STRING), 2, '0'), ':', "
        "lpad(CAST(floor(pmod(local_millis(ms), 3600000) / 60000) AS STRING), 2, '0'), ':', "
        "lpad(CAST(floor(pmod(local_millis(ms), 60000) / 1000) AS STRING), 2, '0'))",
        "parse_ab": "(ab STRING) RETURNS MAP<STRING, STRING> RETURN coalesce(map_filter(transform_values("
        "try_cast(try_parse_json(ab) AS MAP<STRING, VARIANT>), (k, v) -> try_variant_get(v, '$.val', 'string')), "
        "(k, v) -> v IS NOT NULL), CAST(map() AS MAP<STRING, STRING>))",
        "parse_gender": "(g INT) RETURNS STRING RETURN "
        "CASE WHEN g IS NULL THEN NULL WHEN g = 0 THEN '女' WHEN g = 1 THEN '男' ELSE 'ukn' END",
        "url_query_value": "(pg STRING, name STRING) RETURNS STRING RETURN "
        "CASE WHEN instr(pg, '?') > 0 AND substr(pg, instr(pg, '?') + 1) RLIKE concat('(^|&)', name, '=') "
        "THEN regexp_extract(substr(pg, instr(pg, '?') + 1), concat('(?:^|&)', name, '=([^&]*)'), 1) END",
        "parse_path": "(pg STRING) RETURNS MAP<STRING, STRING> RETURN CASE WHEN pg IS NOT NULL THEN map("
        "'itf', substring_index(regexp_replace(pg, '^[A-Za-z][A-Za-z0-9+.\\\\-]*://[^/?#]*', ''), '?', 1), "
        "'channel', url_query_value(pg, 'channel'), '_imei', url_query_value(pg, '_imei'), "
        "'ver', url_query_value(pg, 'ver'), 'tid', url_query_value(pg, 'tid')) END",
        "parse_region": "(ip STRING) RETURNS MAP<STRING, STRING> RETURN map_concat("
        "CASE WHEN ip IS NULL THEN CAST(map() AS MAP<STRING, STRING>) ELSE map('cip', ip) END, "
        "coalesce((SELECT first(map('country', r.country, 'province', r.province, 'city', r.city)) "
        f"FROM {RANGE_VIEW} r WHERE ip RLIKE {IPV4_SQL} AND r.bucket = shiftright("
        + _ip_number_sql().split(" THEN ", 1)[1].removesuffix(" END")
        + f", {shift}) AND "
        + _ip_number_sql().split(" THEN ", 1)[1].removesuffix(" END")
        + " BETWEEN r.ip_start AND r.ip_end), "
        "map('country', 'unknown', 'province', 'unknown', 'city', 'unknown')))",
    }


def register_sql_functions(
    spark: SparkSession, usable_ranges: DataFrame, offset_minutes: int = 480, shift: int = DEFAULT_SHIFT
) -> None:
    """Create the SQL functions and the ``ip_region_buckets`` view in this session."""
    buckets = usable_ranges.select(*RANGE_COLUMNS).withColumn(
        "bucket", F.explode(F.sequence(F.shiftright("ip_start", shift), F.shiftright("ip_end", shift)))
    )
    buckets.createOrReplaceTempView(RANGE_VIEW)
    for name, definition in sql_functions(offset_minutes, shift).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition}")
