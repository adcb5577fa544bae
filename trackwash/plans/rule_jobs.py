"""The rule-driven job: predicates and output fields come from the catalog.

Rules are loaded once, checked (every function must be known, every input
field must be a decoded column) and compiled to column expressions.  Each
route then filters its decoded input with the AND of its predicates and
selects its output fields in output field id order.  A rule whose function
fills several fields reads each field as a key of the function's map result;
a rule that fills one field gets the whole result.  ``parse_region`` is a
range lookup, so it runs as the broadcast range join instead of a column
function.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwash.functions import ab_assignments, gender_label, time_map, url_parts
from trackwash.operators.decode import FIELD, REASON, accepted, decode_payloads
from trackwash.operators.filters import all_predicates, apply_predicates
from trackwash.operators.messages import admit_messages
from trackwash.operators.region import RegionLookup
from trackwash.operators.rules import RuleCatalog
from trackwash.plans.common import APP_TOPIC, WEB_TOPIC, Inputs
from trackwash.session import new_work_dir
from trackwash.spec import APP_TRACK_SCHEMA, PayloadSchema


def _path_map(pg: Column) -> Column:
    parts = url_parts(pg)
    return F.create_map(*[x for k, v in parts.items() for x in (F.lit(k), v)])


# Named functions that rules may apply, as column builders.  Names not listed
# here must be Spark built-ins or functions registered in the session.
COLUMN_FUNCTIONS: dict[str, Callable[[Column], Column]] = {
    "parse_time": time_map,
    "parse_gender": gender_label,
    "parse_ab": ab_assignments,
    "parse_path": _path_map,
}
REGION_FUNCTION = "parse_region"
REJECT = "struct<kpart:int,offset:bigint,value:string,reason:string,field:string>"


class CatalogError(ValueError):
    """The rule catalog names something the job cannot run."""


@dataclass(frozen=True)
class OutputRule:
    output_field_id: int
    output_field: str
    input_field: str
    udf_name: str | None
    rule_outputs: int


@dataclass
class CompiledRoute:
    pipeline_id: int
    input_topic: str
    output_topic: str
    predicates: list[str | None] = field(default_factory=list)
    outputs: list[OutputRule] = field(default_factory=list)

    @property
    def input_fields(self) -> list[str]:
        return sorted({o.input_field for o in self.outputs})


def _function_known(spark: SparkSession, name: str) -> bool:
    if name in COLUMN_FUNCTIONS or name == REGION_FUNCTION:
        return True
    return spark.catalog.functionExists(name)


def compile_routes(spark: SparkSession, catalog: RuleCatalog) -> list[CompiledRoute]:
    """Load and check the catalog once; the compiled routes are small driver-side config."""
    unknown = catalog.transform_rules.where(F.col("udf_id").isNotNull()).join(
        catalog.udf_catalog, "udf_id", "left_anti"
    )
    missing_ids = sorted({r.udf_id for r in unknown.select("udf_id").collect()})
    if missing_ids:
        raise CatalogError(f"transform rules name unknown function ids {missing_ids}")
    routes = {
        r.pipeline_id: CompiledRoute(r.pipeline_id, r.input_topic, r.output_topic)
        for r in catalog.routes().collect()
    }
    for r in catalog.resolve_validation_rules().collect():
        if r.pipeline_id in routes:
            routes[r.pipeline_id].predicates.append(r.filter_sql)
    for r in catalog.rule_outputs().collect():
        if r.udf_name is not None and not _function_known(spark, r.udf_name):
            raise CatalogError(f"rule of pipeline {r.pipeline_id} names unknown function {r.udf_name!r}")
        if r.pipeline_id in routes:
            routes[r.pipeline_id].outputs.append(
                OutputRule(r.output_field_id, r.output_field, r.input_field, r.udf_name, r.rule_outputs)
            )
    for route in routes.values():
        route.outputs.sort(key=lambda o: o.output_field_id)
        route.predicates.sort(key=lambda p: (p is None, p or ""))
    return sorted(routes.values(), key=lambda r: r.pipeline_id)


def catalog_schema(catalog: RuleCatalog, topic: str) -> PayloadSchema:
    """Decode schema of a topic from its catalog fields, every field read as text."""
    rows = (
        catalog.topic_fields.join(
            catalog.topic_catalog.where(F.col("topic_name") == topic), "topic_id"
        )
        .select("field_id", "field_name")
        .collect()
    )
    names = [r.field_name for r in sorted(rows, key=lambda r: r.field_id)]
    return PayloadSchema.from_declaration({n: "String" for n in names})


def region_map(ip: Column, names: dict[str, str]) -> Column:
    """Whole region map: cip (absent for a NULL ip), country, province, city."""
    places = [x for k in ("country", "province", "city") for x in (F.lit(k), F.col(names[k]))]
    return F.when(ip.isNull(), F.create_map(*places)).otherwise(
        F.create_map(F.lit("cip"), ip, *places)
    )


def apply_route(
    events: DataFrame, route: CompiledRoute, lookup: RegionLookup, carry: list[str] | None = None
) -> DataFrame:
    """Filter by the route's predicates and build its output fields from the rules.

    ``carry`` names input columns to keep after the output fields.
    """
    rows, outputs = route_outputs(apply_predicates(events, route.predicates), [route], lookup)
    return rows.select(*outputs[route.pipeline_id], *(carry or []))


def route_outputs(
    rows: DataFrame, routes: list[CompiledRoute], lookup: RegionLookup
) -> tuple[DataFrame, dict[int, list[Column]]]:
    """The output fields of each route by pipeline id, over the returned rows; each address is looked up once."""
    for route in routes:
        if missing := [f for f in route.input_fields if f not in rows.columns]:
            raise CatalogError(f"pipeline {route.pipeline_id} reads undecoded fields {missing}")
    results: dict[tuple[str, str], Column] = {}
    for i, rule in enumerate(sorted({(o.udf_name, o.input_field) for route in routes for o in route.outputs if o.udf_name})):
        udf_name, input_field = rule
        if udf_name == REGION_FUNCTION:
            names = {k: f"_rg{i}_{k}" for k in ("country", "province", "city")}
            rows = lookup.lookup(rows, input_field, names)
            results[rule] = region_map(F.col(input_field).cast("string"), names)
        elif udf_name in COLUMN_FUNCTIONS:
            results[rule] = COLUMN_FUNCTIONS[udf_name](F.col(input_field))
        else:
            results[rule] = F.call_function(udf_name, F.col(input_field))

    def output(o: OutputRule) -> Column:
        if o.udf_name is None:
            return F.col(o.input_field).alias(o.output_field)
        result = results[(o.udf_name, o.input_field)]
        return (result[o.output_field] if o.rule_outputs > 1 else result).alias(o.output_field)

    return rows, {route.pipeline_id: [output(o) for o in route.outputs] for route in routes}


class RuleJob:
    """Compiled routes plus the decode schema of each input topic."""

    def __init__(
        self, inputs: Inputs, schemas: dict[str, PayloadSchema] | None = None, catalog: RuleCatalog | None = None
    ):
        self.inputs = inputs
        self.catalog = catalog or inputs.tables.catalog()
        self.routes = compile_routes(inputs.spark, self.catalog)
        self.schemas = {APP_TOPIC: APP_TRACK_SCHEMA, **(schemas or {})}

    def route_for(self, input_topic: str, output_topic: str | None = None) -> CompiledRoute:
        """The route between two topics; the output may be left out where the input has one route."""
        found = [r for r in self.routes if r.input_topic == input_topic and output_topic in (None, r.output_topic)]
        if len(found) != 1:
            raise CatalogError(f"{len(found)} routes configured from {input_topic!r} to {output_topic or 'any topic'!r}")
        return found[0]

    def schema_for(self, topic: str) -> PayloadSchema:
        if topic not in self.schemas:
            self.schemas[topic] = catalog_schema(self.catalog, topic)
        return self.schemas[topic]

    def decoded(self, messages: DataFrame, topic: str) -> DataFrame:
        """Accepted decoded rows of one input topic (all copies)."""
        return accepted(decode_payloads(admit_messages(messages, topic), self.schema_for(topic)))

    def transform(self, messages: DataFrame, topic: str, output_topic: str | None = None) -> DataFrame:
        route = self.route_for(topic, output_topic)
        return apply_route(self.decoded(messages, topic), route, self.inputs.lookup())

    def fan_out(self, messages: DataFrame) -> DataFrame:
        """``topic, pipeline_id, reject`` and the output fields of all routes, one row per row written.

        Each input topic is decoded once.  A decoded row becomes one row per
        pipeline whose predicates keep it, under that pipeline's output topic.  A
        message that can't be decoded comes out once, under its input topic, as
        ``reject`` and without a pipeline.  Fields that a pipeline doesn't fill are NULL.
        """
        reject = F.struct("kpart", "offset", "value", F.col(REASON).alias("reason"), F.col(FIELD).alias("field"))
        columns = {"topic": "string", "pipeline_id": "bigint", "reject": REJECT}
        reserved, inputs = set(columns), []
        for topic in sorted({route.input_topic for route in self.routes}):
            routes = [route for route in self.routes if route.input_topic == topic]
            decoded = decode_payloads(admit_messages(messages, topic), self.schema_for(topic))
            rows, outputs = route_outputs(decoded, routes, self.inputs.lookup())
            for found in (f for fields in outputs.values() for f in rows.select(*fields).schema):
                if found.name in reserved or columns.setdefault(found.name, found.dataType) != found.dataType:
                    raise CatalogError(f"output field {found.name!r} has two types or a reserved name")
            inputs.append((topic, routes, rows, outputs))

        def written(**filled: Column) -> Column:
            return F.struct(*[filled.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in columns.items()])

        results = []
        for topic, routes, rows, outputs in inputs:
            good = F.col(REASON).isNull()
            found = [F.when(~good, written(topic=F.lit(topic), reject=reject))]
            for route in routes:
                kept, names = all_predicates(route.predicates), [o.output_field for o in route.outputs]
                row = written(
                    topic=F.lit(route.output_topic), pipeline_id=F.lit(route.pipeline_id),
                    **dict(zip(names, outputs[route.pipeline_id])),
                )
                found.append(F.when(good if kept is None else good & kept, row))
            results.append(rows.select(F.inline(F.array_compact(F.array(*found)))))
        return reduce(DataFrame.unionByName, results)


def write_all_routes(job: RuleJob, messages: DataFrame, path: str) -> DataFrame:
    """Run every route, write all output topics and the quarantine in one pass, and return the written table.

    Each output topic has a folder (``accepted=true/topic=...``), and so have the
    undecodable messages of each input topic (``accepted=false/topic=...``).
    """
    rows = job.fan_out(messages).withColumn("accepted", F.col("reject").isNull())
    rows.write.partitionBy("accepted", "topic").parquet(path)
    return job.inputs.spark.read.schema(rows.schema).parquet(path)


def all_routes_job(spark: SparkSession, folder: str, catalog: RuleCatalog | None = None) -> DataFrame:
    """What all routes of the folder's catalog, or of the one given, write: ``pipeline_id, topic`` and their fields."""
    job = RuleJob(Inputs(spark, folder), catalog=catalog)
    table = write_all_routes(job, job.inputs.tables.messages, new_work_dir(spark, "routes"))
    fields = [c for c in table.columns if c not in ("pipeline_id", "topic", "accepted", "reject")]
    return table.where("accepted").select("pipeline_id", "topic", *fields)


def rule_transform_app_job(spark: SparkSession, folder: str) -> DataFrame:
    job = RuleJob(Inputs(spark, folder))
    return job.transform(job.inputs.tables.messages, APP_TOPIC)


def rule_transform_web_job(spark: SparkSession, folder: str) -> DataFrame:
    job = RuleJob(Inputs(spark, folder))
    return job.transform(job.inputs.tables.messages, WEB_TOPIC)


def apply_validation_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """(pipeline_id, kpart, pos) of every distinct message its route's predicates keep.

    Each input topic is decoded once, for all of its pipelines.
    """
    job = RuleJob(Inputs(spark, folder))
    parts = []
    for topic in sorted({route.input_topic for route in job.routes}):
        keepers = []
        for route in (r for r in job.routes if r.input_topic == topic):
            kept = all_predicates(route.predicates)
            keepers.append(F.when(F.lit(True) if kept is None else kept, F.lit(route.pipeline_id).cast("bigint")))
        rows = job.decoded(job.inputs.tables.messages, topic)
        kept = rows.select(F.explode(F.array_compact(F.array(*keepers))).alias("pipeline_id"), "kpart", "offset")
        parts.append(kept.distinct().withColumnRenamed("offset", "pos"))
    return reduce(DataFrame.unionByName, parts)


def _catalog(spark: SparkSession, folder: str) -> RuleCatalog:
    return Inputs(spark, folder).tables.catalog()


def resolve_validation_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).resolve_validation_rules()


def resolve_transform_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).resolve_transform_rules()


def resolve_output_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).resolve_output_fields()


def explode_field_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).explode_field_ids()


def function_fanout_job(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).function_fanout()


def classify_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).classify_rules()


def fields_by_fanout_job(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).fields_by_fanout()


def union_output_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).union_output_fields()


def group_concat_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).group_concat_fields()


def distinct_routes_job(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).distinct_routes()


def rule_lineage_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).rule_lineage_report()


def validate_rule_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).validate()
