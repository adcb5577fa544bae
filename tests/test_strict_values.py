"""Values at the edge of what decoding accepts.  All payloads are made up for the test."""

import datetime as dt

from trackwash.functions.ab import ab_assignments
from trackwash.functions.ip import ip_to_number
from trackwash.functions.numbers import NUMBER_TEXT, lenient_whole
from trackwash.operators.decode import decode_payloads
from trackwash.plans.identity import identity_clusters
from trackwash.sources.tables import MESSAGE_SCHEMA
from trackwash.spec import APP_TRACK_SCHEMA, PayloadSchema
from trackwash.streaming.counters import FlowLedger, current_counters

from pyspark.sql import functions as F


def _reasons(spark, payloads):
    now = dt.datetime(2026, 3, 1)
    rows = [("app_track", 0, i, None, p, now) for i, p in enumerate(payloads)]
    decoded = decode_payloads(spark.createDataFrame(rows, MESSAGE_SCHEMA), APP_TRACK_SCHEMA)
    return [r.reject_reason for r in decoded.orderBy("offset").collect()]


def test_only_one_strict_json_object_is_accepted(spark):
    expected = {
        '{"clt":"a"}': None,
        ' {"clt":"a"} ': None,
        '{"clt":"a","clt":"b"}': None,
        "{'clt':'a'}": "not_json",
        '{"clt":"a"} trailing': "not_json",
        '{"clt":"a"}{"clt":"b"}': "not_json",
        '{"clt":"a"},{"clt":"b"}': "not_json",
        '{"clt":"a"}]': "not_json",
        '{"clt":"a"}],x': "not_json",
        '{"clt":"a"},{"_end_of_text":"1"}],[': "not_json",
        '1],[': "not_json",
        '{"dur":NaN}': "not_json",
        '{"clt":"a"': "not_json",
        "[1]": "not_object",
        "[]": "not_object",
        "null": "not_object",
        '"text"': "not_object",
        '{"dur":"x"}': "bad_type",
    }
    assert dict(zip(expected, _reasons(spark, list(expected)))) == expected


def test_a_nested_object_takes_no_text_after_it(spark):
    texts = [r'"{\"host\":\"h\"}"', r'"{\"host\":\"h\"} x"', r'"{\"host\":\"h\"}]"', '{"host":"h"}', '["h"]', '"h"']
    rows = [("app_track", 0, i, None, f'{{"meta":{t}}}', dt.datetime(2026, 3, 1)) for i, t in enumerate(texts)]
    decoded = decode_payloads(spark.createDataFrame(rows, MESSAGE_SCHEMA), APP_TRACK_SCHEMA).orderBy("offset").collect()
    assert [r.meta__host for r in decoded] == ["h", None, None, "h", None, None]
    assert [r.reject_reason for r in decoded] == [None] * 6


def test_numbers_are_truncated_and_take_no_line_feed(spark):
    texts = ["1.99999999999", "-1.99999999999", "1.5e1", "7", "7\n", "9223372036854775807", "9223372036854775808"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in rows.orderBy("i").select(lenient_whole(F.col("t"))).collect()]
    assert got == [1, -1, 15, 7, None, 9223372036854775807, None]
    addresses = spark.createDataFrame([("1.2.3.4",), ("1.2.3.4\n",)], "ip string")
    assert [r[0] for r in addresses.select(ip_to_number(F.col("ip"))).collect()] == [16909060, None]


def test_a_typed_key_is_converted_once_for_value_and_check(spark):
    texts = ['{"n":"1.5"}', '{"n":"x"}', '{"n":null}', "{}"]
    rows = spark.createDataFrame([("t", 0, i, None, t, dt.datetime(2026, 3, 1)) for i, t in enumerate(texts)], MESSAGE_SCHEMA)
    decoded = decode_payloads(rows, PayloadSchema.from_declaration({"n": "Double"}))
    got = [(r.n, r.reject_reason, r.reject_field) for r in decoded.orderBy("offset").collect()]
    assert got == [(1.5, None, None), (None, "bad_type", "n"), (0.0, None, None), (0.0, None, None)]
    assert decoded._jdf.queryExecution().optimizedPlan().toString().count(NUMBER_TEXT) == 1


def test_a_chain_of_users_is_one_cluster(spark):
    edges = [(f"u{i:03}", f"d{i + k:03}") for i in range(200) for k in (0, 1)] + [("w", "e")]
    got = {r.uid: r.cluster_id for r in identity_clusters(spark.createDataFrame(edges, "uid string, clt string")).collect()}
    assert got == {f"u{i:03}": "u000" for i in range(200)} | {"w": "w"}


def test_a_flush_after_another_is_seen(spark, tmp_path):
    saved = spark.createDataFrame([("20260301", "t", 1, 1)], "dt string, topic string, num_in long, num_out long")
    ledger, table = FlowLedger(spark, str(tmp_path / "ledger"), saved), str(tmp_path / "table")
    for batch, n in enumerate((4, 7)):
        ledger.record(saved.withColumn("num_in", F.lit(n).cast("long")), batch)
        ledger.flush(table, saved)
    assert current_counters(spark, table).first().num_in == 12


def test_numbers_keep_the_text_they_were_written_in(spark):
    """What a payload's ``x`` decodes to as A/B value, next to numbers in strings that must stay as they are."""
    written = ["1.0", "1.10", "12345678.9", "1", "-0.50", "1e5", "2.5E-3", "12345678901234567890", "true", '"1.50"']
    texts = [f'{{"ab":{{"x,1.5":{{"val": {w} }}}},"kv":"a:1.5,\\\\","an":{{"z":[1.50,2]}}}}' for w in written]
    now = dt.datetime(2026, 3, 1)
    rows = [("app_track", 0, i, None, t, now) for i, t in enumerate(texts)]
    decoded = decode_payloads(spark.createDataFrame(rows, MESSAGE_SCHEMA), APP_TRACK_SCHEMA).orderBy("offset")
    got = decoded.select(ab_assignments(F.col("ab")).alias("ab"), "kv", "an").collect()
    assert [r.ab for r in got] == [{"x,1.5": w.strip('"')} for w in written]
    assert {(r.kv, r.an) for r in got} == {("a:1.5,\\", '{"z":[1.50,2]}')}


def test_wrong_numbers_stay_wrong(spark):
    payloads = ['{"dur":01.5}', '{"dur":1.}', '{"dur":1.5.2}', '{"dur":1.5e}', '{"x":[1.5,01.5]}', '{"dur":.5}']
    assert _reasons(spark, payloads) == ["not_json"] * len(payloads)


def test_a_number_with_an_exponent_is_read_exactly(spark):
    rows = [("app_track", 0, 0, None, '{"dur":123456789012345678e0}', dt.datetime(2026, 3, 1))]
    decoded = decode_payloads(spark.createDataFrame(rows, MESSAGE_SCHEMA), APP_TRACK_SCHEMA)
    assert decoded.first().dur == 123456789012345678
