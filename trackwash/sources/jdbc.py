"""Relational stores: the rule catalog and the counter table over JDBC.

The catalog is small configuration, so it may live in any database reachable
over JDBC; resolution joins then run in Spark (see ``RuleCatalog``).  The
counter upsert writes the day's rows to a staging table and merges them into
the counter table with one ``MERGE`` statement in the database, so a failed
write raises instead of being logged and dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from trackwash.operators.rules import RuleCatalog
from trackwash.sources.tables import CATALOG_TABLES


def read_jdbc(spark: SparkSession, url: str, table: str, **properties: str) -> DataFrame:
    """A table, or a parenthesised subquery with an alias, read over JDBC."""
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties).load()


def read_catalog(spark: SparkSession, url: str, **properties: str) -> RuleCatalog:
    return RuleCatalog(*(read_jdbc(spark, url, name, **properties) for name in CATALOG_TABLES))


def merge_statement(target: str, staging: str) -> str:
    """``MERGE`` of staged counter rows into the counter table keyed by (dt, topic)."""
    return (
        f"MERGE INTO {target} t USING {staging} s ON t.dt = s.dt AND t.topic = s.topic "
        "WHEN MATCHED THEN UPDATE SET num_in = s.num_in, num_out = s.num_out "
        "WHEN NOT MATCHED THEN INSERT (dt, topic, num_in, num_out) "
        "VALUES (s.dt, s.topic, s.num_in, s.num_out)"
    )


def upsert_counters_jdbc(
    counters: DataFrame, url: str, target: str, staging_prefix: str, execute, **properties: str
) -> None:
    """Stage ``counters`` in a new table and merge them into ``target``.

    The staging table gets a fresh name (``<staging_prefix>_<id>``), is created
    by this call and dropped by it after the merge.  ``execute`` runs one SQL
    statement on the database; any failure propagates to the caller.
    """
    staging = f"{staging_prefix}_{uuid.uuid4().hex[:12]}"
    counters.select("dt", "topic", "num_in", "num_out").write.format("jdbc").option("url", url).option(
        "dbtable", staging
    ).options(**properties).mode("errorifexists").save()
    execute(merge_statement(target, staging))
    execute(f"DROP TABLE {staging}")
