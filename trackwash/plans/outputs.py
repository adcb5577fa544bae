"""The cleansing job with its outputs: events, quarantine and daily counts that become visible together.

A batch is decoded once and written once.  Its daily counts are then taken from
the written table, so they can't differ from it.  The manifest, one small file
that names both folders, comes last, and readers look only at what a manifest
names.  A batch that fails between two writes leaves nothing visible, and running
it again adds new folders beside the unused ones.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwash.operators.decode import FIELD, REASON, decode_payloads
from trackwash.operators.records import with_record
from trackwash.operators.region import RegionLookup
from trackwash.plans.cleanse import cleansed_columns
from trackwash.plans.common import APP_TOPIC, Inputs
from trackwash.plans.flow import REJECTED, WRITTEN, message_fate
from trackwash.plans.reports import local_day
from trackwash.session import new_work_dir
from trackwash.sources.tables import read_if_written
from trackwash.spec import APP_TRACK_SCHEMA

MANIFEST = "batch string, rows string, counts string"


def cleansed_with_fates(messages: DataFrame, lookup: RegionLookup, topic: str = APP_TOPIC) -> DataFrame:
    """``fate, dt, event, reject`` of every message of a topic.

    ``event`` holds the cleansed columns of a message that goes to the output,
    ``reject`` the quarantined message with its reason.  Both are NULL for
    messages that are dropped as empty or for lack of a client id.
    """
    decoded = decode_payloads(messages.where(F.col("topic") == topic), APP_TRACK_SCHEMA)
    fates = decoded.withColumn("fate", message_fate())
    reject = F.struct("kpart", F.col("offset").alias("pos"), "value", F.col(REASON).alias("reason"), F.col(FIELD).alias("field"))
    # The columns are computed behind a plan barrier: as part of the condition they would outgrow generated code.
    located = with_record(lookup.lookup(fates, "ip"), "event", F.struct(*cleansed_columns()))
    return located.select(
        "fate",
        local_day(F.col("ingest_time")).alias("dt"),
        F.when(F.col("fate") == WRITTEN, F.col("event")).alias("event"),
        F.when(F.col("fate") == REJECTED, reject).alias("reject"),
    )


@dataclass(frozen=True)
class CleansedBatches:
    """The committed batches below ``root``, a folder that every executor can reach."""

    spark: SparkSession
    root: str

    def commit(self, batch: str, rows: DataFrame) -> bool:
        """Write a batch of ``cleansed_with_fates`` rows; False, and nothing written, if it is there already.

        One writer at a time may commit a batch.
        """
        if not self._manifests().where(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        rows_path, counts_path = f"rows/attempt={attempt}", f"counts/attempt={attempt}"
        rows.write.partitionBy("fate").parquet(f"{self.root}/{rows_path}")
        counts = self.spark.read.schema(rows.schema).parquet(f"{self.root}/{rows_path}").groupBy("dt").agg(
            F.count(F.lit(1)).alias("num_in"), F.count_if(F.col("fate") == WRITTEN).alias("num_out")
        )
        counts.write.parquet(f"{self.root}/{counts_path}")
        manifest = self.spark.createDataFrame([(batch, rows_path, counts_path)], MANIFEST)
        manifest.coalesce(1).write.mode("append").parquet(f"{self.root}/manifests")
        return True

    def events(self) -> DataFrame:
        """The cleansed columns of all committed batches."""
        return self._read("rows").where(F.col("fate") == WRITTEN).select("event.*")

    def quarantine(self) -> DataFrame:
        """``kpart, pos, value, reason, field`` of all messages that could not be decoded."""
        return self._read("rows").where(F.col("fate") == REJECTED).select("reject.*")

    def counts(self) -> DataFrame:
        """``dt, num_in, num_out`` over all committed batches."""
        return self._read("counts").groupBy("dt").agg(F.sum("num_in").alias("num_in"), F.sum("num_out").alias("num_out"))

    def _read(self, kind: str) -> DataFrame:
        """All committed folders of a kind as one table; the driver holds one path a batch."""
        paths = [f"{self.root}/{row[0]}" for row in self._manifests().select(kind).collect()]
        if not paths:
            raise FileNotFoundError(f"no committed batch in {self.root}")
        return self.spark.read.option("basePath", f"{self.root}/{kind}").parquet(*paths)

    def _manifests(self) -> DataFrame:
        found = read_if_written(self.spark, f"{self.root}/manifests")
        return self.spark.createDataFrame([], MANIFEST) if found is None else found


def write_cleansed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse the folder's messages, commit events, quarantine and counts, and return the written events."""
    inputs = Inputs(spark, folder)
    batches = CleansedBatches(spark, new_work_dir(spark, "cleansed"))
    batches.commit("all", cleansed_with_fates(inputs.tables.messages, inputs.lookup()))
    return batches.events()
