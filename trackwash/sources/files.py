"""File formats of the job's side inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Headerless comma-separated range lines: first address, last address
# (inclusive, as numbers), country, province, city.  Extra fields are ignored.
IP_RANGE_CSV_SCHEMA = T.StructType([
    T.StructField("ip_start", T.LongType()),
    T.StructField("ip_end", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
])


def read_ip_range_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a range file: no header, no quoting, malformed numbers become NULL bounds."""
    return (
        spark.read.schema(IP_RANGE_CSV_SCHEMA)
        .option("header", "false")
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
