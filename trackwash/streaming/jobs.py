"""Micro-batch handlers of the cleansing, rule-driven and schemaless jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trackwash.functions.sql import register_sql_functions
from trackwash.operators.decode import REASON, accepted, decode_payloads, quarantine_rows
from trackwash.operators.records import parse_record, with_record
from trackwash.operators.region import RegionLookup, usable_ranges
from trackwash.plans.cleanse import CLEANSED_COLUMNS, cleanse, encode_messages
from trackwash.plans.common import APP_OUTPUT_TOPIC, APP_TOPIC, OFFSET_MINUTES
from trackwash.plans.configured_sql import sql_transform
from trackwash.plans.enrich import encode_records, enrich
from trackwash.plans.reports import local_day
from trackwash.plans.rule_jobs import RuleJob, apply_route
from trackwash.session import accept_repeated_keys
from trackwash.spec import APP_TRACK_SCHEMA, PayloadSchema
from trackwash.streaming.batches import read_batches, write_batch
from trackwash.streaming.counters import FlowLedger, due

Clock = Callable[[DataFrame, int], datetime]


def _prepare_lookup(ranges: DataFrame) -> RegionLookup:
    lookup = RegionLookup(usable_ranges(ranges))
    lookup.broadcastable  # size check once, before the first batch
    return lookup


class CleanseStream:
    """The configured-schema job per micro-batch: output, quarantine and counters.

    ``clock`` gives the processing time of a batch (wall clock by default); on
    batches whose minute is divisible by five the running totals are upserted
    into ``counter_table`` when one is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranges: DataFrame,
        root: str,
        topic: str = APP_TOPIC,
        output_topic: str = APP_OUTPUT_TOPIC,
        schema: PayloadSchema = APP_TRACK_SCHEMA,
        saved_counters: DataFrame | None = None,
        counter_table: str | None = None,
        clock: Clock | None = None,
        offset_minutes: int = OFFSET_MINUTES,
    ):
        accept_repeated_keys(spark)
        self.spark = spark
        self.topic = topic
        self.output_topic = output_topic
        self.schema = schema
        self.offset_minutes = offset_minutes
        self.lookup = _prepare_lookup(ranges)
        self.root = root.rstrip("/")
        self.output = f"{self.root}/output/{output_topic}"
        self.quarantine = f"{self.root}/quarantine/{topic}"
        self.saved = saved_counters
        self.ledger = FlowLedger(spark, f"{self.root}/counters", saved_counters)
        self.counter_table = counter_table
        self.clock = clock or (lambda _batch, _id: datetime.now())

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("topic") == self.topic)
        decoded = decode_payloads(rows, self.schema).withColumn(
            "dt", local_day(F.col("ingest_time"), self.offset_minutes)
        ).persist()
        try:
            admitted = F.coalesce(F.length("value") > 0, F.lit(False))
            clt_ok = F.col("clt").isNotNull() & (F.col("clt") != "")
            written = admitted & F.col(REASON).isNull() & clt_ok
            # The first look at the batch touches all of it, so that all cores decode it.
            days = decoded.groupBy("dt").agg(
                F.count(F.lit(1)), F.count_if(written), F.count_if(admitted)
            ).collect()
            counts = self.ledger.counts([(dt, self.topic, read, out) for dt, read, out, _ in days])
            if not any(day[-1] for day in days):
                if days:
                    self.ledger.record(counts, batch_id)
                return
            accepted = decoded.where(admitted & F.col(REASON).isNull()).drop(REASON)
            write_batch(cleanse(accepted, self.lookup, self.offset_minutes, keep=["dt"]), self.output, batch_id)
            write_batch(quarantine_rows(decoded.where(admitted)), self.quarantine, batch_id)
            self.ledger.record(counts, batch_id)
            if self.counter_table and self.saved is not None and due(self.clock(batch, batch_id)):
                self.ledger.flush(self.counter_table, self.saved)
        finally:
            decoded.unpersist()

    def flush_on_stop(self) -> str | None:
        """Upsert the running totals once more when the job stops, whatever the minute."""
        if self.counter_table and self.saved is not None:
            return self.ledger.flush(self.counter_table, self.saved)
        return None

    def rows(self) -> DataFrame | None:
        out = read_batches(self.spark, self.output)
        return None if out is None else out.select(*CLEANSED_COLUMNS)

    def rejects(self) -> DataFrame | None:
        return read_batches(self.spark, self.quarantine)


class RuleStream:
    """Every catalog route from one subscription, each route to its own output topic."""

    def __init__(self, job: RuleJob, root: str):
        self.job = job
        self.spark = job.inputs.spark
        self.root = root.rstrip("/")
        self.lookup = job.inputs.lookup()
        self.lookup.broadcastable
        self.ledger = FlowLedger(self.spark, f"{self.root}/counters")

    @property
    def topics(self) -> list[str]:
        return [r.input_topic for r in self.job.routes]

    def output_path(self, output_topic: str) -> str:
        return f"{self.root}/output/{output_topic}"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("topic").isin(self.topics)).persist()
        outs: list[DataFrame] = []
        try:
            if rows.isEmpty():
                return
            day = local_day(F.col("ingest_time"))
            counts = rows.groupBy(
                F.col("topic"), day.alias("dt")
            ).agg(F.count(F.lit(1)).alias("num_in"), F.lit(0).cast("bigint").alias("num_out"))
            for route in self.job.routes:
                decoded = self.job.decoded(rows, route.input_topic).withColumn("_dt", day)
                out = apply_route(decoded, route, self.lookup, carry=["_dt"]).persist()
                outs.append(out)
                write_batch(out.drop("_dt"), self.output_path(route.output_topic), batch_id)
                written = out.groupBy(F.col("_dt").alias("dt")).agg(
                    F.lit(0).cast("bigint").alias("num_in"), F.count(F.lit(1)).alias("num_out")
                )
                counts = counts.unionByName(written.withColumn("topic", F.lit(route.input_topic)))
            totals = counts.groupBy("dt", "topic").agg(
                F.sum("num_in").alias("num_in"), F.sum("num_out").alias("num_out")
            )
            self.ledger.record(totals, batch_id)
        finally:
            for out in outs:
                out.unpersist()
            rows.unpersist()

    def rows(self, output_topic: str) -> DataFrame | None:
        out = read_batches(self.spark, self.output_path(output_topic))
        return None if out is None else out.drop("batch_id")

    def messages(self) -> DataFrame | None:
        """Every route's written rows as ``topic, msg_key, value`` JSON messages."""
        out = None
        for route in self.job.routes:
            rows = self.rows(route.output_topic)
            if rows is None:
                continue
            encoded = rows.select(
                F.lit(route.output_topic).alias("topic"),
                F.lit(None).cast("string").alias("msg_key"),
                F.to_json(F.struct(*rows.columns)).alias("value"),
            )
            out = encoded if out is None else out.unionByName(encoded)
        return out


class EnrichStream:
    """The schemaless job per micro-batch: enriched JSON messages and counters."""

    def __init__(
        self,
        spark: SparkSession,
        ranges: DataFrame,
        root: str,
        topic: str = APP_TOPIC,
        output_topic: str = APP_OUTPUT_TOPIC,
    ):
        accept_repeated_keys(spark)
        self.spark = spark
        self.topic = topic
        self.output_topic = output_topic
        self.lookup = _prepare_lookup(ranges)
        self.root = root.rstrip("/")
        self.output = f"{self.root}/output/{output_topic}"
        self.ledger = FlowLedger(spark, f"{self.root}/counters")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("topic") == self.topic).withColumn("dt", local_day(F.col("ingest_time")))
        parsed = with_record(rows, "record", parse_record(F.col("value"))).persist()
        try:
            # The first look at the batch touches all of it, so that all cores parse it.
            days = parsed.groupBy("dt").agg(F.count(F.lit(1)), F.count("record")).collect()
            counts = self.ledger.counts([(dt, self.topic, read, out) for dt, read, out in days])
            if not any(day[-1] for day in days):
                if days:
                    self.ledger.record(counts, batch_id)
                return
            enriched = enrich(parsed.where(F.col("record").isNotNull()), self.lookup)
            write_batch(encode_records(enriched, self.output_topic), self.output, batch_id)
            self.ledger.record(counts, batch_id)
        finally:
            parsed.unpersist()

    def rows(self) -> DataFrame | None:
        out = read_batches(self.spark, self.output)
        return None if out is None else out.drop("batch_id")


@dataclass(frozen=True)
class SqlTopic:
    """A topic's configuration; without ``sql``, decoded rows are forwarded unchanged."""

    topic: str
    schema: PayloadSchema
    output_topic: str
    sql: str | None = None


class SqlStream:
    """Each configured topic's SQL text over every decoded micro-batch.

    The SQL reads the view ``tbl_filtered_data``.  Its rows are written as JSON
    messages to the output topic, rejects go to a quarantine, and the counters
    hold messages read and written by day of processing.
    """

    def __init__(
        self, spark: SparkSession, ranges: DataFrame, root: str, topics: list[SqlTopic], clock: Clock | None = None
    ):
        if without := [t.topic for t in topics if not t.output_topic]:
            raise ValueError(f"topics without an output topic: {without}")
        if len({t.topic for t in topics}) < len(topics):
            raise ValueError("a topic is configured twice")
        accept_repeated_keys(spark)
        self.spark = spark
        self.topics = topics
        self.root = root.rstrip("/")
        self.ledger = FlowLedger(spark, f"{self.root}/counters")
        self.clock = clock or (lambda _batch, _id: datetime.now(timezone.utc))
        # A stream runs in a copy of this session, made when it starts.
        register_sql_functions(spark, usable_ranges(ranges))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        day = (self.clock(batch, batch_id).astimezone(timezone.utc) + timedelta(minutes=OFFSET_MINUTES)).strftime("%Y%m%d")
        counts = []
        for config in self.topics:
            read, written = Observation(), Observation()
            messages = batch.where(F.col("topic") == config.topic).observe(read, F.count(F.lit(1)).alias("n"))
            decoded = decode_payloads(messages.where(F.length("value") > 0), config.schema).persist()
            try:
                write_batch(quarantine_rows(decoded), f"{self.root}/quarantine/{config.topic}", batch_id)
                rows = accepted(decoded)
                if config.sql:
                    rows = sql_transform(batch.sparkSession, rows, config.sql)
                else:
                    rows = rows.select(*[name for name, _, _ in config.schema.flat_columns()])
                encoded = encode_messages(rows, config.output_topic, rows.columns)
                write_batch(
                    encoded.observe(written, F.count(F.lit(1)).alias("n")),
                    f"{self.root}/output/{config.topic}", batch_id,
                )
                counts.append((day, config.topic, read.get["n"], written.get["n"]))
            finally:
                decoded.unpersist()
        self.ledger.record(self.ledger.counts(counts), batch_id)

    def messages(self, topic: str) -> DataFrame | None:
        """The JSON messages written for an input topic."""
        out = read_batches(self.spark, f"{self.root}/output/{topic}")
        return None if out is None else out.drop("batch_id")
