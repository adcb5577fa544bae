"""Counter laws, counter merge, and idempotent table loads."""

from pyspark.sql import functions as F

from trackwash.plans import tables
from trackwash.plans.cleanse import cleanse
from trackwash.plans.common import Inputs
from trackwash.session import new_work_dir


def test_clean_events_load_is_idempotent(spark, sf0001):
    inputs = Inputs(spark, sf0001)
    rows = cleanse(inputs.app_accepted(), inputs.lookup(), keep=tables.CLEAN_KEY)
    table = new_work_dir(spark, "test_clean") + "/table"
    first_half = rows.where(F.col("kpart") < 6)
    assert tables.merge_clean_events(spark, table, first_half) > 0
    added = tables.merge_clean_events(spark, table, rows)
    again = tables.merge_clean_events(spark, table, rows)
    assert added > 0 and again == 0
    stored = tables.read_clean_events(spark, table)
    distinct = rows.select("kpart", "offset").distinct().count()
    assert stored.count() == distinct
    assert stored.select("kpart", "pos", "uid").subtract(
        tables.clean_events_upsert_job(spark, sf0001).select("kpart", "pos", "uid")
    ).count() == 0


def test_device_profiles_merge_newer_wins(spark):
    ts = F.to_timestamp
    rows = spark.createDataFrame(
        [(0, 1, "2026-03-01 00:00:00", "c1", "u1", "ios", "1", "m", "f", "7"),
         (0, 2, "2026-03-02 00:00:00", "c1", "u2", "android", "2", "m", "f", "8"),
         (1, 1, "2026-03-02 00:00:00", "c1", "u3", "ios", "3", "m", "f", "9")],
        "kpart int, offset bigint, t string, clt string, uid string, os string, osv string, model string, mfrs string, av string",
    ).withColumn("ingest_time", ts("t")).drop("t")
    p = tables.device_profiles(rows).first()
    assert (p.uid, p.osv, p.messages) == ("u3", "3", 3)
    table = new_work_dir(spark, "test_devices") + "/table"
    later = rows.where("kpart = 0 and offset = 1").select(
        "kpart", F.lit(9).cast("bigint").alias("offset"), "clt", F.lit("u9").alias("uid"), "os", "osv", "model",
        "mfrs", "av", ts(F.lit("2026-03-05 00:00:00")).alias("ingest_time"),
    )
    for load in (rows.where("kpart = 1"), rows, later, rows, later):
        tables.merge_device_messages(spark, table, load)
    merged = tables.device_profiles(spark.read.parquet(table)).first()
    assert merged.uid == "u9" and merged.messages == 4
    assert (merged.first_seen.day, merged.last_seen.day) == (1, 5)


def test_reject_reasons_add_up_to_quarantine(spark, sf001):
    from trackwash.plans.cleanse import quarantine_rejects_job, reject_reasons_by_day_job

    by_day = reject_reasons_by_day_job(spark, sf001)
    assert sum(r.messages for r in by_day.collect()) == quarantine_rejects_job(spark, sf001).count()
    assert {r.reason for r in by_day.collect()} <= {"not_json", "not_object", "bad_type"}
