"""Sources and sinks that run without a broker or database."""

import json

from trackwash.sources.files import read_ip_range_file
from trackwash.sources.jdbc import merge_statement
from trackwash.sources.streams import kafka_source_options, subscription
from trackwash.plans.cleanse import encode_messages


def test_subscription_dedupes_and_keeps_order():
    assert subscription("a, b,a,,c") == "a,b,c"
    opts = kafka_source_options("h:9092", ["t1", "t1", "t2"])
    assert opts["subscribe"] == "t1,t2" and opts["startingOffsets"] == "earliest"


def test_range_file_reads_five_fields(spark, tmp_path):
    path = tmp_path / "ranges.csv"
    path.write_text('16777216,16777471,"A",P,C,extra\nx,5,B,,\n')
    rows = read_ip_range_file(spark, str(path)).collect()
    assert tuple(rows[0]) == (16777216, 16777471, '"A"', "P", "C")
    assert rows[1].ip_start is None and rows[1].ip_end == 5


def test_json_messages_omit_nulls(spark):
    df = spark.createDataFrame([("x", None, {"a": "1"}), ("y", 3, {})], "s string, n bigint, ab map<string,string>")
    out = [json.loads(r.value) for r in encode_messages(df, "out", ["s", "n", "ab"]).collect()]
    assert out == [{"s": "x", "ab": {"a": "1"}}, {"s": "y", "n": 3, "ab": {}}]


def test_merge_statement_keys():
    sql = merge_statement("flow", "flow_stage")
    assert "ON t.dt = s.dt AND t.topic = s.topic" in sql and "WHEN NOT MATCHED THEN INSERT" in sql
