"""Parquet tables of a data folder, read by name."""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trackwash.session import accept_repeated_keys

# Columns of the message log as read from the broker.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kpart", T.IntegerType()),
    T.StructField("pos", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ingest_time", T.TimestampType()),
])

CATALOG_TABLES = (
    "topic_catalog", "route_config", "topic_fields",
    "udf_catalog", "validation_rules", "transform_rules",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The parquet table at ``path``, or None if nothing has been written there yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class Tables:
    """Lazy accessors for the tables of one folder (``<folder>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        accept_repeated_keys(spark)
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def messages(self) -> DataFrame:
        """The message log, spread over the cores when its scan has too few splits."""
        from trackwash.operators.messages import spread_partitions

        return spread_partitions(self["messages"])

    @cached_property
    def raw_messages(self) -> DataFrame:
        """The message log as scanned, for jobs whose first step is a shuffle anyway."""
        return self["messages"]

    @cached_property
    def ip_ranges(self) -> DataFrame:
        return self["ip_ranges"]

    @cached_property
    def flow_counters(self) -> DataFrame:
        return self["flow_counters"]

    def catalog(self):
        from trackwash.operators.rules import RuleCatalog

        return RuleCatalog(*(self[name] for name in CATALOG_TABLES))
