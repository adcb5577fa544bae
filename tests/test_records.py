"""The schemaless enrichment steps against the row-at-a-time model, plus edge vectors."""

import json

import pytest

from tests import brute_force as bf
from tests.helpers import bag, diff
from trackwash.operators.region import RegionLookup, usable_ranges
from trackwash.operators.records import record_fields
from trackwash.plans import enrich as E
from trackwash.session import accept_repeated_keys

COLS = ["kpart", "pos", "field", "json_type", "value"]

@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"



@pytest.fixture(scope="module")
def objects(spark, folder):
    msgs = spark.read.parquet(f"{folder}/messages.parquet").where("topic = 'app_track'").collect()
    out = {}
    for m in msgs:
        if m.value:
            state, obj = bf.parse_object(m.value)
            if state == "ok":
                out[(m.kpart, m.pos)] = obj
    ranges = bf.Ranges([tuple(r) for r in spark.read.parquet(f"{folder}/ip_ranges.parquet").collect()])
    return out, ranges


@pytest.mark.parametrize(
    "name,steps",
    [
        ("record_hoist_ab", ("hoist_ab",)),
        ("record_time_parts", ("time_parts",)),
        ("record_region", ("region",)),
        ("record_flatten", ("flatten",)),
        ("enrich_records", E.STEPS),
    ],
)
def test_steps_match_model(spark, folder, objects, name, steps):
    objs, ranges = objects
    want = bag([r for k, o in objs.items() for r in bf.record_rows(k, bf.enrich(o, ranges, steps))], COLS)
    got = bag(getattr(E, f"{name}_job")(spark, folder).collect(), COLS)
    assert got == want, diff(want, got)


def enrich_values(spark, values, steps=E.STEPS, ranges=None):
    msgs = spark.createDataFrame(
        [("app_track", 0, i, v) for i, v in enumerate(values)], "topic string, kpart int, pos bigint, value string"
    )
    ranges = ranges or spark.createDataFrame(
        [(16777216, 16777216 + 200 * 65536 - 1, "NATION_0", "P0", None)],
        "ip_start bigint, ip_end bigint, country string, province string, city string",
    )
    lookup = RegionLookup(usable_ranges(ranges))
    accept_repeated_keys(spark)
    recs = E.enrich(E.parsed_records(msgs), lookup, steps)
    rows = record_fields(recs, "record", ["pos"], raw="value").collect()
    out = {}
    for r in rows:
        out.setdefault(r.pos, {})[r.field] = (r.json_type, r.value)
    return out


def test_hoist_keeps_empty_and_invalid_ab(spark):
    got = enrich_values(spark, ['{"ab":{}}', '{"x":1,"ab":{"x":{"val":2}}}', '{"ab":"oops"}',
                                '{"ab":{"a":{"vid":"1"},"b":{"val":"B"}}}'], ("hoist_ab",))
    assert got[0] == {"ab": ("object", "{}")}
    assert got[1] == {"x": ("string", "2")}
    assert got[2] == {"ab": ("string", "oops")}
    assert got[3] == {"b": ("string", "B")}


def test_flatten_types_and_positions(spark):
    got = enrich_values(spark, ['{"meta":{"pos":"7","host":"h"},"ext":{"t":[1]}}',
                                '{"meta":"{\\"pos\\": \\"n/a\\", \\"line_number\\": 3}","ext":5}'], ("flatten",))
    assert got[0] == {"meta_pos": ("number", "7"), "meta_host": ("string", "h"), "ext_t": ("array", "[1]")}
    assert got[1] == {"meta_line_number": ("number", "3")}


def test_time_parts_rules(spark):
    got = enrich_values(spark, ['{"server_time":1572969600000}', '{"server_time":"1577808000"}',
                                '{"server_time":"abc"}', '{"server_time":1.5}', '{"year":1}'], ("time_parts",))
    assert got[0]["day"] == ("number", "6") and got[0]["hour"] == ("number", "0")
    assert got[1]["year"] == ("number", "2020")
    assert "year" not in got[2] and "year" not in got[3]
    assert got[4] == {"year": ("number", "1")}


def test_region_unknown_and_null_place(spark):
    got = enrich_values(spark, ['{"ip":"1.0.0.1"}', '{"ip":"n/a"}', '{"x":1}', '{"ip":null}'], ("region",))
    assert got[0] == {"ip": ("string", "1.0.0.1"), "cip": ("string", "1.0.0.1"),
                      "country": ("string", "NATION_0"), "province": ("string", "P0")}
    assert got[1]["country"] == ("string", "unknown") and got[1]["cip"] == ("string", "n/a")
    assert "cip" not in got[2] and got[2]["city"] == ("string", "unknown")
    assert "cip" not in got[3]


def test_unknown_keys_and_order_survive(spark):
    value = '{"sdk_debug":{"trace":[49,"x"],"note":"ok"},"amount":0.0,"paid":false,"n":-3}'
    got = enrich_values(spark, [value])[0]
    assert got["sdk_debug"] == ("object", '{"trace":[49,"x"],"note":"ok"}')
    assert got["amount"] == ("number", "0.0")
    assert got["paid"] == ("boolean", "false")
    assert got["n"] == ("number", "-3")


def test_nested_objects_keep_member_order(spark):
    value = '{"ext":{"o":{"z":1,"a":2}},"meta":"{\\"q\\": {\\"y\\": 1, \\"b\\": [2]}}","ip":{"k":1,"c":2}}'
    got = enrich_values(spark, [value])[0]
    assert got["ext_o"] == ("object", '{"z":1,"a":2}')
    assert got["meta_q"] == ("object", '{"y":1,"b":[2]}')
    assert got["cip"] == ("object", '{"k":1,"c":2}')


def test_values_keep_their_text(spark):
    """Numbers as shortest decimals, members in input order whatever their keys hold, and the last of repeated keys."""
    got = enrich_values(spark, [
        '{"a":12345678901234567890,"b":12345678.9,"c":1.10,"d":1e7,"e":2.0,"f":0.0001,"g":1e22}',
        '{"ext":{"arr":[{"b":1,"a":2}]},"ext_arr":[1]}',
        '{"a":{"z\\"q":1,"b":12345678.90},"it\'s":{"z":1,"a":2}}',
        '{"a":1,"a":2,"o":{"x":1,"c":1},"o":{"x":2,"c":1}}',
        '{"ab":{"x":{"val":1.0},"y":{"val":12345678.9}}}',
    ], ("hoist_ab", "flatten"))
    number = {k: v[1] for k, v in got[0].items()}
    assert number == {"a": "12345678901234567890", "b": "12345678.9", "c": "1.1", "d": "10000000.0", "e": "2.0",
                      "f": "0.0001", "g": "1.0E22"}
    assert got[1] == {"ext_arr": ("array", '[{"b":1,"a":2}]')}
    assert got[2] == {"a": ("object", '{"z\\"q":1,"b":12345678.9}'), "it\'s": ("object", '{"z":1,"a":2}')}
    assert got[3] == {"a": ("number", "2"), "o": ("object", '{"x":2,"c":1}')}
    assert got[4] == {"x": ("string", "1.0"), "y": ("string", "12345678.9")}


def test_encoded_record_round_trips(spark):
    msgs = spark.createDataFrame([("app_track", 0, 0, '{"a":"x","b":[1,2],"c":null}')],
                                 "topic string, kpart int, pos bigint, value string")
    out = E.encode_records(E.parsed_records(msgs)).first()
    assert json.loads(out.value) == {"a": "x", "b": [1, 2]}
    assert out.msg_key is None and out.topic == "app_track_clean"
