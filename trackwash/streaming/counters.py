"""Per-batch flow counters: the only state the jobs own.

Each micro-batch writes its per-day in/out counts to a ledger folder named by
its batch id, overwriting any earlier attempt, so a replayed batch counts
once.  Running totals are the saved baseline (read once, when the job first
starts, and kept with the ledger so a restart re-uses it) plus the ledger
sums.  ``flush`` upserts the totals into the counter table.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwash.plans.flow import COUNTER_COLUMNS, COUNTER_KEY, merge_counters, save_counters
from trackwash.sources.tables import read_if_written
from trackwash.streaming.batches import read_batches, write_batch

FLUSH_EVERY_MINUTES = 5
COUNTS = "dt string, topic string, num_in bigint, num_out bigint"


class FlowLedger:
    def __init__(self, spark: SparkSession, root: str, saved: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger = f"{self.root}/ledger"
        self.baseline_path = f"{self.root}/baseline"
        if saved is not None and not self._exists(self.baseline_path):
            saved.select(*COUNTER_COLUMNS).dropDuplicates(COUNTER_KEY).write.mode(
                "errorifexists"
            ).parquet(self.baseline_path)

    def _exists(self, path: str) -> bool:
        return read_if_written(self.spark, path) is not None

    def counts(self, rows: list[tuple[str, str, int, int]]) -> DataFrame:
        """A batch's ``dt, topic, num_in, num_out`` rows, a few a day, as a table."""
        return self.spark.createDataFrame(rows, COUNTS)

    def record(self, counts: DataFrame, batch_id: int) -> None:
        """Store one batch's ``dt, topic, num_in, num_out`` rows under its batch id."""
        write_batch(counts.select(*COUNTER_COLUMNS), self.ledger, batch_id)

    def batch_totals(self) -> DataFrame:
        rows = read_batches(self.spark, self.ledger)
        if rows is None:
            return self.counts([])
        return rows.groupBy(*COUNTER_KEY).agg(
            F.sum("num_in").alias("num_in"), F.sum("num_out").alias("num_out")
        )

    def totals(self) -> DataFrame:
        """Running totals per (dt, topic): baseline plus every recorded batch."""
        counted = self.batch_totals()
        if not self._exists(self.baseline_path):
            return counted
        base = self.spark.read.parquet(self.baseline_path)
        both = base.unionByName(counted)
        return both.groupBy(*COUNTER_KEY).agg(
            F.sum("num_in").alias("num_in"), F.sum("num_out").alias("num_out")
        )

    def flush(self, table_root: str, saved: DataFrame) -> str:
        """Upsert the totals into a new version of the counter table; returns its path.

        Each flush writes ``<table_root>/version=<n>`` from the previous
        version (or ``saved``), so a table is never overwritten while read.
        """
        previous = current_counters(self.spark, table_root)
        versions = read_if_written(self.spark, table_root)
        latest = versions.agg(F.max("version")).first()[0] if versions is not None else None
        version = int(latest.split("-")[0]) + 1 if latest else 0
        base = previous if previous is not None else saved
        path = f"{table_root.rstrip('/')}/version={version:012d}-{uuid.uuid4().hex}"
        save_counters(merge_counters(base, self.totals()), path)
        return path


def current_counters(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The latest flushed version of a counter table, or None before the first flush."""
    versions = read_if_written(spark, table_root)
    if versions is None:
        return None
    latest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == latest).drop("version")


def due(now: datetime, every: int = FLUSH_EVERY_MINUTES) -> bool:
    return now.minute % every == 0

