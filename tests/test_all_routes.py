"""Every route in one batch, where one input topic feeds two output topics."""

import pytest

from trackwash.operators.rules import RuleCatalog
from trackwash.plans import cleanse, rule_jobs
from trackwash.plans.common import Inputs
from trackwash.session import new_work_dir
from trackwash.sources.tables import CATALOG_TABLES


def _as_set(df, columns):
    return sorted(repr([sorted(v.items()) if isinstance(v, dict) else v for v in r]) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def catalog(spark, sf0001):
    """The stored catalog and a second route of the app topic, made up for the test."""
    tables = {name: spark.read.parquet(f"{sf0001}/{name}.parquet").distinct() for name in CATALOG_TABLES}
    added = {
        "route_config": (30, 1, 4),
        "validation_rules": (30, "paid"),
        "transform_rules": (30, "101", "401", None),
    }
    for name, row in added.items():
        tables[name] = tables[name].union(spark.createDataFrame([row], tables[name].schema))
    return RuleCatalog(**tables)


def test_each_route_writes_its_own_rows(spark, sf0001, catalog):
    both = rule_jobs.all_routes_job(spark, sf0001, catalog).cache()
    app, web = rule_jobs.rule_transform_app_job(spark, sf0001), rule_jobs.rule_transform_web_job(spark, sf0001)
    assert _as_set(both.where("pipeline_id = 10 and topic = 'app_track_clean'"), app.columns) == _as_set(app, app.columns)
    assert _as_set(both.where("pipeline_id = 20 and topic = 'web_track_clean'"), web.columns) == _as_set(web, web.columns)
    paid = Inputs(spark, sf0001).app_accepted().where("paid")
    assert _as_set(both.where("pipeline_id = 30"), ["uid"]) == _as_set(paid, ["uid"]) != []
    assert both.where("pipeline_id = 30 and (country is not null or itf is not null)").count() == 0
    without = rule_jobs.all_routes_job(spark, sf0001)
    assert _as_set(without, without.columns) == _as_set(both.where("pipeline_id <> 30"), without.columns)


def test_outputs_and_rejects_have_their_own_folders(spark, sf0001, catalog):
    job, path = rule_jobs.RuleJob(Inputs(spark, sf0001), catalog=catalog), new_work_dir(spark, "test_routes")
    written = rule_jobs.write_all_routes(job, job.inputs.tables.messages, path)
    clean = spark.read.parquet(f"{path}/accepted=true/topic=app_track_clean")
    assert clean.count() == written.where("pipeline_id = 10").count() > 0
    rejects = spark.read.parquet(f"{path}/accepted=false/topic=app_track").selectExpr("reject.*")
    expected = cleanse.quarantine_rejects_job(spark, sf0001)
    assert _as_set(rejects, rejects.columns) == _as_set(expected, expected.columns) != []


def test_a_field_of_two_types_is_refused(spark, sf0001, catalog):
    tables = {name: getattr(catalog, name) for name in CATALOG_TABLES}
    # Field 101 is text, and the output field that it goes to is a map in another route.
    other = tables["transform_rules"].where("pipeline_id <> 30").union(
        spark.createDataFrame([(30, "101", "405", None)], tables["transform_rules"].schema))
    job = rule_jobs.RuleJob(Inputs(spark, sf0001), catalog=RuleCatalog(**{**tables, "transform_rules": other}))
    with pytest.raises(rule_jobs.CatalogError, match="two types"):
        job.fan_out(job.inputs.tables.messages)
