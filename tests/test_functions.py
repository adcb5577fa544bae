"""Edge vectors for the column functions and the decoder."""

import pytest
from pyspark.sql import functions as F

from trackwash.functions import (
    ab_assignments,
    calendar_parts,
    epoch_millis,
    event_time_text,
    gender_label,
    ip_to_number,
    url_parts,
)
from trackwash.operators.decode import REASON, FIELD, decode_payloads
from trackwash.operators.rules import group_concat
from trackwash.spec import APP_TRACK_SCHEMA, PayloadSchema


def one_col(spark, values, typ):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_ip_to_number(spark):
    vals = ["1.2.3.4", "255.255.255.255", "0.0.0.0", "010.1.1.1", "1.2.3", "300.1.1.1", "::1",
            " 10.2.3.4", "n/a", "", None, "1.2.3.4.5", "1..2.3", "1.2.3.-4"]
    got = dict(one_col(spark, vals, "string").select("x", ip_to_number(F.col("x"))).collect())
    assert got["1.2.3.4"] == 16909060
    assert got["255.255.255.255"] == 4294967295
    assert got["0.0.0.0"] == 0
    assert got["010.1.1.1"] == 10 * 16777216 + 65536 + 256 + 1
    for bad in ["1.2.3", "300.1.1.1", "::1", " 10.2.3.4", "n/a", "", None, "1.2.3.4.5", "1..2.3", "1.2.3.-4"]:
        assert got[bad] is None, bad


@pytest.mark.parametrize(
    "epoch,expected",
    [
        (1572969599, (2019, 11, 5, 23, 59)),
        (1572969600000, (2019, 11, 6, 0, 0)),
        (1577808000, (2020, 1, 1, 0, 0)),
        (0, (1970, 1, 1, 8, 0)),
        (999999999, (1970, 1, 12, 21, 46)),
        (-1, (1970, 1, 1, 7, 59)),
    ],
)
def test_calendar_parts_ten_character_rule(spark, epoch, expected):
    df = one_col(spark, [epoch], "bigint")
    p = calendar_parts(epoch_millis(F.col("x")))
    row = df.select(*[p[k] for k in ["year", "month", "day", "hour", "minute"]]).first()
    assert tuple(row) == expected


def test_calendar_parts_do_not_depend_on_session_zone(spark):
    df = one_col(spark, [1711846800000, 1572969600000], "bigint")
    p = calendar_parts(F.col("x"))
    cols = [p[k] for k in ["year", "month", "day", "hour", "minute"]]
    before = df.select(*cols, event_time_text(F.col("x"))).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = df.select(*cols, event_time_text(F.col("x"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_event_time_text(spark):
    df = one_col(spark, [0, 1572969599999, -1, 9999999999999999999 // 10**10], "bigint")
    got = [r[0] for r in df.select(event_time_text(F.col("x"))).collect()]
    assert got[0] == "1970-01-01 08:00:00"
    assert got[1] == "2019-11-05 23:59:59"
    assert got[2] == "1970-01-01 07:59:59"


def test_ab_assignments(spark):
    vals = ['{"a":{"vid":"1","val":4},"b":{"vid":"2"}}', None, "{}", "oops", "[1]",
            '{"x":{"val":null},"y":"str","z":{"val":"B"},"w":{"val":true}}']
    got = [r[0] for r in one_col(spark, vals, "string").select(ab_assignments(F.col("x"))).collect()]
    assert got[0] == {"a": "4"}
    assert got[1] == {} and got[2] == {} and got[3] == {} and got[4] == {}
    assert got[5] == {"z": "B", "w": "true"}


def test_gender_label(spark):
    got = [r[0] for r in one_col(spark, [0, 1, 2, None, -1], "int").select(gender_label(F.col("x"))).collect()]
    assert got == ["女", "男", "ukn", None, "ukn"]


def test_url_parts(spark):
    vals = ["/news/list?channel=feed&ver=1&tid=9", "https://m.example.test/mall/item?channel=Feed&x=1",
            "/a?channel=&channel=b", "/plain", "https://host", None, "/q?_imei=abc&tid=1&tid=2"]
    df = one_col(spark, vals, "string")
    parts = url_parts(F.col("x"))
    rows = {r["x"]: r for r in df.select("x", *[c.alias(k) for k, c in parts.items()]).collect()}
    assert rows["/news/list?channel=feed&ver=1&tid=9"]["itf"] == "/news/list"
    assert rows["/news/list?channel=feed&ver=1&tid=9"]["ver"] == "1"
    assert rows["https://m.example.test/mall/item?channel=Feed&x=1"]["itf"] == "/mall/item"
    assert rows["https://m.example.test/mall/item?channel=Feed&x=1"]["channel"] == "Feed"
    assert rows["/a?channel=&channel=b"]["channel"] == ""
    assert rows["/plain"]["channel"] is None and rows["/plain"]["itf"] == "/plain"
    assert rows["https://host"]["itf"] == ""
    assert rows["/q?_imei=abc&tid=1&tid=2"]["_imei"] == "abc"
    assert rows["/q?_imei=abc&tid=1&tid=2"]["tid"] == "1"


def test_group_concat(spark):
    df = spark.createDataFrame([("g", "b"), ("g", None), ("g", "a"), ("g", "b"), ("h", None)], "k string, v string")
    got = dict(df.groupBy("k").agg(group_concat(F.col("v"))).collect())
    assert got == {"g": "a,b,b", "h": ""}


def decode_values(spark, values, schema=APP_TRACK_SCHEMA):
    msgs = spark.createDataFrame(
        [("app_track", 0, i, None, v, None) for i, v in enumerate(values)],
        "topic string, kpart int, pos bigint, msg_key string, value string, ingest_time timestamp",
    )
    return sorted(decode_payloads(msgs, schema).collect(), key=lambda r: r["offset"])


def test_decode_rejects(spark):
    rows = decode_values(spark, ["{oops", "null", "[1]", "   ", '"s"', "12", '{"dur":"x"}', '{"eid":true}',
                                 '{"paid":"maybe"}', '{"amount":"1e3"}'])
    assert [(r[REASON], r[FIELD]) for r in rows] == [
        ("not_json", None), ("not_object", None), ("not_object", None), ("not_json", None),
        ("not_object", None), ("not_object", None), ("bad_type", "dur"), ("bad_type", "eid"),
        ("bad_type", "paid"), (None, None),
    ]
    assert rows[-1]["amount"] == 1000.0


def test_decode_lenient_numbers_and_defaults(spark):
    rows = decode_values(spark, ['{"dur":12}', '{"dur":"12"}', '{"dur":1.9}', '{}', '{"dur":-1.9}', '{"dur":null}'])
    assert [r["dur"] for r in rows] == [12, 12, 1, 0, -1, 0]
    assert rows[3]["paid"] is False and rows[3]["amount"] == 0.0 and rows[3]["gender"] == 0


def test_decode_strings_and_nesting(spark):
    rows = decode_values(spark, [
        '{"uid":true,"kv":"{\\"a\\": 1}","ab":{"x":{"vid":"1","val":"2"}},"meta":{"pos":"7","host":"h"}}',
        '{"meta":"{\\"pos\\": \\"8\\"}","ext":{}}',
        '{"uid":" spaced ","ext":"oops"}',
    ])
    assert rows[0]["uid"] == "true"
    assert rows[0]["kv"] == '{"a": 1}'
    assert rows[0]["ab"] == '{"x":{"vid":"1","val":"2"}}'
    assert rows[0]["meta__pos"] == "7" and rows[0]["meta__host"] == "h" and rows[0]["ext__label"] is None
    assert rows[1]["meta__pos"] == "8" and rows[1]["ext__label"] is None
    assert rows[2]["uid"] == " spaced " and rows[2]["ext__label"] is None


def test_typed_nested_child_defaults(spark):
    schema = PayloadSchema.from_declaration({"p": {"n": "Long"}})
    rows = decode_values(spark, ['{}', '{"p":{}}', '{"p":"{\\"n\\": 5}"}'], schema)
    assert [r["p__n"] for r in rows] == [None, 0, 5]


def test_expand_map_fields(spark):
    from trackwash.operators.filters import expand_map_fields

    df = spark.createDataFrame([({"country": "A", "city": "B"},)], "m map<string,string>")
    row = expand_map_fields(df, "m", ["country", "province"]).first()
    assert row.asDict() == {"country": "A", "province": None}
