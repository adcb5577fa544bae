"""Configured-SQL mode of the cleansing job.

Each decoded batch is exposed as the view ``tbl_filtered_data`` and the
Spark SQL text configured for the topic runs over it, with the enrichment
functions registered as SQL functions.  With no SQL configured, decoded rows
are forwarded unchanged (see ``passthrough_events_job``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackwash.functions.sql import RANGE_VIEW, register_sql_functions
from trackwash.plans.common import Inputs

BATCH_VIEW = "tbl_filtered_data"

# The shipped configuration of topic app_track: the 59 cleansed columns.  The
# range lookup is written as a broadcast equi-join on the address bucket.
CLEANSED_EVENTS_SQL = f"""
SELECT /*+ BROADCAST(r) */
  e.uid, e.clt, e.et, event_time_text(e.et) AS event_time, e.lt, e.eid, e.itemid, e.su, e.sc, e.sty,
  e.ip, e.kv, e.tz, e.api, e.dur, e.prd, e.os, e.isp, e.mfrs, e.model, e.mac, e.idfa, e.dssid,
  e.imeis, e.andid, e.uuid, e.lty, parse_ab(e.ab) AS ab, e.act, e.ac, e.an, e.av, e.blk, e.dname,
  e.idfv, e.net, e.osv, e.pg, e.pos, e.ssid, e.vt, e.ext__label AS ext_label,
  e.ext__schema AS ext_schema, e.ext__reserved AS ext_reserved, e.ua, e.server_time,
  e.request_method,
  CASE WHEN r.ip_start IS NULL THEN 'unknown' ELSE r.country END AS country,
  CASE WHEN r.ip_start IS NULL THEN 'unknown' ELSE r.province END AS province,
  CASE WHEN r.ip_start IS NULL THEN 'unknown' ELSE r.city END AS city,
  parse_time(e.server_time)['year'] AS year, parse_time(e.server_time)['month'] AS month,
  parse_time(e.server_time)['day'] AS day, parse_time(e.server_time)['hour'] AS hour,
  parse_time(e.server_time)['minute'] AS minute,
  e.meta__file_name AS meta_file_name,
  CASE WHEN e.meta__pos RLIKE '^-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?$'
       THEN try_cast(try_cast(e.meta__pos AS DECIMAL(38, 9)) AS BIGINT) END AS meta_pos,
  CASE WHEN e.meta__line_number RLIKE '^-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?$'
       THEN try_cast(try_cast(e.meta__line_number AS DECIMAL(38, 9)) AS BIGINT) END AS meta_line_number,
  e.meta__host AS meta_host
FROM {BATCH_VIEW} e
LEFT JOIN {RANGE_VIEW} r
  ON r.bucket = ip_bucket(e.ip) AND ip_number(e.ip) BETWEEN r.ip_start AND r.ip_end
WHERE e.clt IS NOT NULL AND e.clt != ''
"""


def sql_transform(spark: SparkSession, batch: DataFrame, sql: str, view: str = BATCH_VIEW) -> DataFrame:
    """Run configured SQL over one decoded batch exposed as ``view``."""
    batch.createOrReplaceTempView(view)
    return spark.sql(sql)


def configured_sql_transform_job(spark: SparkSession, folder: str, sql: str = CLEANSED_EVENTS_SQL) -> DataFrame:
    inputs = Inputs(spark, folder)
    register_sql_functions(spark, inputs.lookup().ranges)
    return sql_transform(spark, inputs.app_accepted(), sql)
