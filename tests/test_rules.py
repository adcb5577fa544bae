"""Rule catalog resolution and the rule-driven job."""

import pytest
from pyspark.sql import functions as F

from tests import brute_force as bf
from tests.helpers import bag, diff
from trackwash.operators.rules import RuleCatalog
from trackwash.plans import rule_jobs as RJ
from trackwash.plans.common import Inputs


def test_resolution_chain(spark, sf001):
    cat = Inputs(spark, sf001).tables.catalog()
    rules = {(r.pipeline_id, r.input_field_id): r for r in cat.resolve_transform_rules().collect()}
    assert rules[(10, 104)].input_field == "server_time" and rules[(10, 104)].udf_name == "parse_time"
    assert rules[(20, 301)].udf_name is None and rules[(20, 301)].output_topic == "web_track_clean"
    outs = cat.resolve_output_fields().collect()
    assert 999 not in {r.output_field_id for r in outs}
    assert {r.output_field for r in outs if r.pipeline_id == 10 and r.input_field_id == 106} == {"ab"}
    fan = {(r.input_topic, r.udf_name): r.n for r in cat.function_fanout().collect()}
    assert fan[("app_track", "parse_time")] == 6 and fan[("app_track", "parse_region")] == 3
    kinds = {(r.pipeline_id, r.input_field_id): r.kind for r in cat.classify_rules().collect()}
    assert kinds[(10, 101)] == "plain" and kinds[(10, 107)] == "many" and kinds[(10, 105)] == "one"
    cols = {r.output_topic: r.columns for r in cat.union_output_fields().collect()}
    assert cols["app_track_clean"] == (
        "uid,client_id,country,province,city,year,month,day,hour,sex,ab,minute,et_parts,itf,channel,act"
    )
    lineage = {(r.output_topic, r.output_field): r.source for r in cat.rule_lineage_report().collect()}
    assert lineage[("app_track_clean", "country")] == "parse_region(ip)['country']"
    assert lineage[("app_track_clean", "et_parts")] == "parse_time(et)"
    assert lineage[("app_track_clean", "client_id")] == "clt"
    problems = {(r.problem, r.item_id, r.pipeline_id) for r in cat.validate().collect()}
    assert ("unknown_output_field", 999, 10) in problems
    assert ("topic_without_route", 5, None) in problems


def small_catalog(spark, udfs=((1, "parse_time"),), rules=((10, "1", "2", 1),)):
    mk = spark.createDataFrame
    return RuleCatalog(
        mk([(1, "in"), (2, "out"), (3, "lonely")], "topic_id bigint, topic_name string"),
        mk([(10, 1, 2)], "pipeline_id bigint, input_topic_id bigint, output_topic_id bigint"),
        mk([(1, 1, "server_time", "Long"), (2, 2, "parts", None), (5, 2, "misplaced", "String")],
           "field_id bigint, topic_id bigint, field_name string, field_type string"),
        mk(list(udfs), "udf_id bigint, udf_name string"),
        mk([(10, None), (99, "x = 1")], "pipeline_id bigint, filter_sql string"),
        mk(list(rules), "pipeline_id bigint, input_field_ids string, output_field_ids string, udf_id bigint"),
    )


def test_catalog_problems_and_unknown_function(spark):
    cat = small_catalog(spark, rules=((10, "1", "2,7", 1), (10, "5", "2", 42)))
    problems = {(r.problem, r.item_id, r.pipeline_id) for r in cat.validate().collect()}
    assert problems == {
        ("unknown_output_field", 7, 10),
        ("unknown_function", 42, 10),
        ("input_field_not_in_input_topic", 5, 10),
        ("field_type_missing", 2, None),
        ("topic_without_route", 3, None),
    }
    with pytest.raises(RJ.CatalogError):
        RJ.compile_routes(spark, cat)
    # validation rules of unknown pipelines vanish; NULL predicates are kept
    assert [tuple(r) for r in cat.resolve_validation_rules().collect()] == [(10, "in", None)]


def test_group_concat_of_null_only_names(spark):
    cat = small_catalog(spark)
    assert {r.output_topic: r.fields for r in cat.group_concat_fields().collect()} == {"out": "parts"}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_rule_transform_app_matches_model(spark, data_root, name):
    sf001 = f"{data_root}/{name}"
    msgs = spark.read.parquet(f"{sf001}/messages.parquet").where("topic = 'app_track'").collect()
    ranges = bf.Ranges([tuple(r) for r in spark.read.parquet(f"{sf001}/ip_ranges.parquet").collect()])
    want = []
    for m in msgs:
        if not m.value:
            continue
        reason, _, row = bf.decode(m.value)
        if reason or row["clt"] in (None, "") or row["uid"] is None:
            continue
        country, province, city = ranges.place(row["ip"])
        y, mo, d, h, mi = bf.parts(bf.millis(row["server_time"]))
        ey, emo, ed, eh, emi = bf.parts(bf.millis(row["et"]))
        path = bf.url(row["pg"])
        want.append({
            "uid": row["uid"], "client_id": row["clt"], "country": country, "province": province,
            "city": city, "year": y, "month": mo, "day": d, "hour": h, "sex": bf.gender_label(row["gender"]),
            "ab": bf.ab_map(row["ab"]), "minute": mi,
            "et_parts": {"time": row["et"], "year": ey, "month": emo, "day": ed, "hour": eh, "minute": emi},
            "itf": path["itf"], "channel": path["channel"], "act": None if row["act"] is None else row["act"].upper(),
        })
    got_df = RJ.rule_transform_app_job(spark, sf001)
    cols = got_df.columns
    assert cols == ["uid", "client_id", "country", "province", "city", "year", "month", "day", "hour",
                    "sex", "ab", "minute", "et_parts", "itf", "channel", "act"]
    got = bag(got_df.collect(), cols)
    assert got == bag(want, cols), diff(bag(want, cols), got)


def test_rule_transform_web_region_map(spark, sf001):
    rows = RJ.rule_transform_web_job(spark, sf001)
    assert rows.columns == ["uid", "itf", "channel", "ver", "region"]
    sample = rows.where(F.col("region")["country"] == "unknown").first()
    assert set(sample.region) <= {"cip", "country", "province", "city"}
    assert rows.where(F.col("region").isNull()).count() == 0


def test_repeated_rule_row_is_one_rule(spark):
    cat = small_catalog(spark, udfs=((1, "upper"),), rules=((10, "1", "2", 1), (10, "1", "2", 1)))
    (route,) = RJ.compile_routes(spark, cat)
    assert [(o.output_field, o.rule_outputs) for o in route.outputs] == [("parts", 1)]
    assert [tuple(r) for r in cat.rule_lineage_report().collect()] == [("out", "parts", "upper(server_time)")]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_validation_rules_keep_what_each_route_keeps_alone(spark, data_root, name):
    from trackwash.operators.filters import apply_predicates
    from trackwash.plans.common import Inputs
    from trackwash.plans.rule_jobs import RuleJob, apply_validation_rules_job

    folder = f"{data_root}/{name}"
    job, want = RuleJob(Inputs(spark, folder)), set()
    for route in job.routes:
        rows = job.decoded(job.inputs.tables.messages, route.input_topic)
        kept = apply_predicates(rows, route.predicates).select("kpart", "offset")
        want |= {(route.pipeline_id, *r) for r in kept.collect()}
    got = [tuple(r) for r in apply_validation_rules_job(spark, folder).collect()]
    assert want and len(got) == len(set(got)) and set(got) == want
