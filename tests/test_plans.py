"""Physical-plan checks of the main jobs."""

import contextlib
import io

from trackwash.operators.decode import accepted, decode_payloads
from trackwash.plans import cleanse, enrich, rule_jobs
from trackwash.spec import APP_TRACK_SCHEMA


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def assert_native(text: str):
    for bad in ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"]:
        assert bad not in text, bad


def test_cleanse_plan_is_native_with_broadcast_range_join(spark, sf0001):
    text = plan(cleanse.cleanse_events_job(spark, sf0001))
    assert_native(text)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "PushedFilters: [IsNotNull(topic), IsNotNull(value), EqualTo(topic,app_track)" in text
    scan = next(line for line in text.splitlines() if "ReadSchema: struct<topic" in line)
    assert "msg_key" not in scan


def test_decode_parses_each_payload_once(spark, sf0001):
    text = plan(cleanse.cleanse_events_job(spark, sf0001))
    # one parse of the whole payload (nested parents are decoded from their own text)
    assert text.count("from_json(ArrayType(StructType(StructField(dur") == 1


def test_rule_and_record_jobs_are_native(spark, sf0001):
    assert_native(plan(rule_jobs.rule_transform_app_job(spark, sf0001)))
    assert_native(plan(enrich.enrich_records_job(spark, sf0001)))


def optimized_nodes(df, kind: str) -> list[str]:
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    return [line for line in lines if line.lstrip(" :+-").startswith(kind)]


def test_a_filter_on_the_reject_reason_repeats_no_type_check(spark, sf0001):
    messages = spark.read.parquet(f"{sf0001}/messages.parquet")
    filters = optimized_nodes(accepted(decode_payloads(messages, APP_TRACK_SCHEMA)), "Filter")
    assert filters and not any("RLIKE" in f or "xxhash64" in f for f in filters)


def test_plan_barriers_explode_computed_columns(spark, sf0001):
    for job in (cleanse.cleanse_events_job, enrich.record_time_parts_job):
        generates = optimized_nodes(job(spark, sf0001), "Generate explode")
        assert generates and not any("json" in g for g in generates)
