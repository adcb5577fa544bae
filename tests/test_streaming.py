"""Stream handlers: restart from the checkpoint, and replay of a batch id."""

import pytest
from pyspark.sql import functions as F

from trackwash.plans.cleanse import cleanse_events_job
from trackwash.plans.configured_sql import CLEANSED_EVENTS_SQL
from trackwash.session import new_work_dir
from trackwash.sources.streams import file_messages
from trackwash.sources.tables import MESSAGE_SCHEMA
from trackwash.spec import APP_TRACK_SCHEMA, PayloadSchema
from trackwash.streaming.batches import run_available
from trackwash.streaming.jobs import CleanseStream, SqlStream, SqlTopic
from trackwash.streaming.stateful import dedupe_events


def as_json(df):
    return df.select(F.to_json(F.struct(*sorted(df.columns))).alias("j"))


def stage_parts(spark, folder, source, parts):
    msgs = spark.read.parquet(f"{folder}/messages.parquet").select([f.name for f in MESSAGE_SCHEMA.fields])
    for p in parts:
        msgs.where(F.pmod(F.col("kpart"), F.lit(3)) == p).coalesce(1).write.mode("append").parquet(source)


def test_cleanse_stream_restart_and_replay(spark, sf0001):
    root = new_work_dir(spark, "test_stream")
    ranges = spark.read.parquet(f"{sf0001}/ip_ranges.parquet")
    job = CleanseStream(spark, ranges, root)
    source, checkpoint = f"{root}/source", f"{root}/checkpoint"
    stage_parts(spark, sf0001, source, [0, 1])
    run_available(file_messages(spark, source, 1), job.handle, checkpoint)
    first = job.rows().count()
    stage_parts(spark, sf0001, source, [2])
    run_available(file_messages(spark, source, 1), job.handle, checkpoint)
    got, want = as_json(job.rows()), as_json(cleanse_events_job(spark, sf0001))
    assert 0 < first < got.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    # Delivering batch 0 again overwrites its own output and ledger entry.
    batch0 = spark.read.parquet(f"{sf0001}/messages.parquet").where(F.pmod(F.col("kpart"), F.lit(3)) == 0)
    totals_before = {tuple(r) for r in job.ledger.totals().collect()}
    job.handle(batch0, 0)
    job.handle(batch0, 0)
    assert {tuple(r) for r in job.ledger.totals().collect()} == totals_before
    assert as_json(job.rows()).exceptAll(want).count() == 0


def test_dedupe_stream_emits_each_event_once(spark, sf0001):
    root = new_work_dir(spark, "test_dedupe")
    source = f"{root}/source"
    stage_parts(spark, sf0001, source, [0, 1, 2])
    q = dedupe_events(file_messages(spark, source, 1)).writeStream.format("memory").queryName(
        "dedupe_test"
    ).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    q.awaitTermination()
    rows = spark.sql("SELECT eid FROM dedupe_test")
    assert rows.count() == rows.distinct().count() > 0


def test_configured_sql_stream_equals_the_batch_job(spark, sf0001):
    root = new_work_dir(spark, "test_sql_stream")
    source, checkpoint = f"{root}/source", f"{root}/checkpoint"
    ranges = spark.read.parquet(f"{sf0001}/ip_ranges.parquet")
    web = PayloadSchema.from_declaration({"uid": "String", "pg": "String"})
    topics = [
        SqlTopic("app_track", APP_TRACK_SCHEMA, "app_track_clean", CLEANSED_EVENTS_SQL),
        SqlTopic("web_track", web, "web_track_clean"),
    ]
    for parts in [0, 1], [2]:
        stage_parts(spark, sf0001, source, parts)
        job = SqlStream(spark, ranges, root, topics)
        run_available(file_messages(spark, source, 1), job.handle, checkpoint)
    want = cleanse_events_job(spark, sf0001)
    got = job.messages("app_track").select(F.from_json("value", want.schema).alias("r")).select("r.*")
    got, want = as_json(got), as_json(want)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    log = spark.read.parquet(f"{sf0001}/messages.parquet")
    read = {r.topic: r["count"] for r in log.groupBy("topic").count().collect()}
    sums = job.ledger.totals().groupBy("topic").agg(F.sum("num_in"), F.sum("num_out")).collect()
    assert {tuple(r) for r in sums} == {(t, read[t], job.messages(t).count()) for t in ("app_track", "web_track")}


def test_sql_stream_refuses_a_topic_without_output(spark, sf0001):
    ranges = spark.read.parquet(f"{sf0001}/ip_ranges.parquet")
    with pytest.raises(ValueError, match="output topic"):
        SqlStream(spark, ranges, new_work_dir(spark, "refused"), [SqlTopic("app_track", APP_TRACK_SCHEMA, "")])
