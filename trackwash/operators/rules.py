"""The relational rule catalog and its resolution.

Six tables describe the rule-driven job: topics, routes (one pipeline per
input/output topic pair), the fields of each topic, named functions, SQL
predicates per pipeline and transform rules.  A transform rule takes one
input field of the route's input topic, optionally applies a named function,
and fills one or more output fields of the route's output topic.  When a
function fills several fields, each field name is a key of the map the
function returns; when it fills one, that field receives the whole result.

Everything here is a join or an aggregate over the catalog tables; the small
compiled result is read on the driver only to build column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAIN = "plain"
ONE = "one"
MANY = "many"


def _ids(text):
    """Comma-separated id list to an array of BIGINT ids (blank items dropped)."""
    items = F.split(text, ",")
    return F.filter(
        F.transform(items, lambda x: F.trim(x).try_cast("bigint")), lambda x: x.isNotNull()
    )


@dataclass
class RuleCatalog:
    topic_catalog: DataFrame
    route_config: DataFrame
    topic_fields: DataFrame
    udf_catalog: DataFrame
    validation_rules: DataFrame
    transform_rules: DataFrame

    # -- topics and routes -------------------------------------------------

    def _topics(self, prefix: str) -> DataFrame:
        return self.topic_catalog.select(
            F.col("topic_id").alias(f"{prefix}_topic_id"),
            F.col("topic_name").alias(f"{prefix}_topic"),
        )

    def routes(self) -> DataFrame:
        """pipeline_id, input/output topic ids and names."""
        return (
            self.route_config.join(self._topics("input"), "input_topic_id")
            .join(self._topics("output"), "output_topic_id")
            .select("pipeline_id", "input_topic_id", "input_topic", "output_topic_id", "output_topic")
        )

    def distinct_routes(self) -> DataFrame:
        """Distinct (input_topic, output_topic) pairs of the resolved transform rules."""
        return self.resolve_transform_rules().select("input_topic", "output_topic").distinct()

    # -- predicates --------------------------------------------------------

    def resolve_validation_rules(self) -> DataFrame:
        """pipeline_id, input_topic, filter_sql for every rule of a known pipeline."""
        return (
            self.validation_rules.join(self.route_config, "pipeline_id")
            .join(self._topics("input"), "input_topic_id")
            .select("pipeline_id", "input_topic", "filter_sql")
        )

    # -- transform rules ---------------------------------------------------

    def explode_field_ids(self) -> DataFrame:
        """One row per rule and output field id (unknown ids kept)."""
        return self.transform_rules.select(
            "pipeline_id",
            F.trim("input_field_ids").try_cast("bigint").alias("input_field_id"),
            F.explode(_ids(F.col("output_field_ids"))).alias("output_field_id"),
            "udf_id",
        )

    def _resolved(self) -> DataFrame:
        fields = self.topic_fields.select(
            F.col("field_id").alias("input_field_id"),
            F.col("topic_id").alias("input_field_topic_id"),
            F.col("field_name").alias("input_field"),
        )
        rules = self.transform_rules.withColumn(
            "input_field_id", F.trim("input_field_ids").try_cast("bigint")
        )
        udfs = self.udf_catalog.select("udf_id", "udf_name")
        routes = self.route_config.select(
            "pipeline_id", F.col("input_topic_id").alias("route_input_topic_id"), "output_topic_id"
        )
        return (
            rules.join(fields, "input_field_id")
            .join(routes, "pipeline_id")
            .join(self._topics("output"), "output_topic_id")
            .join(
                self._topics("input"),
                F.col("input_field_topic_id") == F.col("input_topic_id"),
            )
            .join(udfs, "udf_id", "left")
        )

    def resolve_transform_rules(self) -> DataFrame:
        """Each rule with its input topic (from the field), output topic, input field and function."""
        return self._resolved().select(
            "pipeline_id", "input_topic", "output_topic", "input_field_id", "input_field",
            "output_field_ids", "udf_name",
        )

    def resolve_output_fields(self) -> DataFrame:
        """Each resolved rule expanded to the output ids that name a field of its output topic."""
        out_fields = self.topic_fields.select(
            F.col("field_id").alias("output_field_id"),
            F.col("topic_id").alias("output_topic_id"),
            F.col("field_name").alias("output_field"),
            F.col("field_type").alias("output_type"),
        )
        exploded = self._resolved().withColumn(
            "output_field_id", F.explode(_ids(F.col("output_field_ids")))
        )
        return exploded.join(out_fields, ["output_field_id", "output_topic_id"]).select(
            "pipeline_id", "input_topic", "output_topic", "input_field_id", "input_field",
            "udf_name", "output_field_id", "output_field", "output_type",
        )

    def function_fanout(self) -> DataFrame:
        """Output fields per (input_topic, udf_name); counted per function, not per rule."""
        return (
            self.resolve_output_fields()
            .where(F.col("udf_name").isNotNull())
            .groupBy("input_topic", "udf_name")
            .agg(F.count(F.lit(1)).alias("n"))
        )

    def classify_rules(self) -> DataFrame:
        """plain / one / many per resolved rule, from the per-function counts."""
        joined = self.resolve_transform_rules().join(
            self.function_fanout(), ["input_topic", "udf_name"], "left"
        )
        kind = (
            F.when(F.col("udf_name").isNull(), F.lit(PLAIN))
            .when(F.col("n") > 1, F.lit(MANY))
            .otherwise(F.lit(ONE))
        )
        return joined.select("pipeline_id", "input_field_id", "udf_name", kind.alias("kind"))

    def fields_by_fanout(self) -> DataFrame:
        """Output fields filled by many-output and one-output functions."""
        kinds = self.classify_rules().select("pipeline_id", "input_field_id", "kind")
        return (
            self.resolve_output_fields()
            .join(kinds, ["pipeline_id", "input_field_id"])
            .where(F.col("kind").isin(MANY, ONE))
            .select("output_topic", "output_field_id", "output_field", "kind")
        )

    def union_output_fields(self) -> DataFrame:
        """Final column list per output topic, in output field id order."""
        fields = self.resolve_output_fields()
        plain = fields.where(F.col("udf_name").isNull())
        computed = fields.where(F.col("udf_name").isNotNull())
        both = plain.unionByName(computed)
        ordered = F.array_sort(F.collect_list(F.struct("output_field_id", "output_field")))
        return both.groupBy("output_topic").agg(
            F.array_join(F.transform(ordered, lambda x: x["output_field"]), ",").alias("columns")
        )

    def group_concat_fields(self) -> DataFrame:
        """Output field names per output topic, comma-joined in text order (NULLs skipped)."""
        return self.resolve_output_fields().groupBy("output_topic").agg(
            group_concat(F.col("output_field")).alias("fields")
        )

    def rule_outputs(self) -> DataFrame:
        """Resolved output fields with the per-rule output count that decides map expansion.

        A rule row stored twice is still one rule, so its outputs are counted once.
        """
        fields = self.resolve_output_fields().distinct()
        per_rule = fields.groupBy("pipeline_id", "input_field_id").agg(
            F.count(F.lit(1)).alias("rule_outputs")
        )
        return fields.join(per_rule, ["pipeline_id", "input_field_id"])

    def rule_lineage_report(self) -> DataFrame:
        """The expression text that produces every output field."""
        rows = self.rule_outputs()
        call = F.concat(F.col("udf_name"), F.lit("("), F.col("input_field"), F.lit(")"))
        source = (
            F.when(F.col("udf_name").isNull(), F.col("input_field"))
            .when(
                F.col("rule_outputs") > 1,
                F.concat(call, F.lit("['"), F.col("output_field"), F.lit("']")),
            )
            .otherwise(call)
        )
        return rows.select("output_topic", "output_field", source.alias("source"))

    def validate(self) -> DataFrame:
        """One row per catalog problem: problem, item_id, pipeline_id."""
        rules = self.transform_rules.withColumn(
            "input_field_id", F.trim("input_field_ids").try_cast("bigint")
        ).join(self.route_config, "pipeline_id")
        fields = self.topic_fields
        out_ids = rules.select(
            "pipeline_id", "output_topic_id", F.explode(_ids(F.col("output_field_ids"))).alias("fid")
        )
        unknown_out = out_ids.join(
            fields.select(F.col("field_id").alias("fid"), F.col("topic_id").alias("output_topic_id")),
            ["fid", "output_topic_id"],
            "left_anti",
        ).select(F.lit("unknown_output_field").alias("problem"), F.col("fid").alias("item_id"), "pipeline_id")
        unknown_fn = (
            self.transform_rules.where(F.col("udf_id").isNotNull())
            .join(self.udf_catalog, "udf_id", "left_anti")
            .select(F.lit("unknown_function").alias("problem"), F.col("udf_id").alias("item_id"), "pipeline_id")
        )
        misplaced = (
            rules.join(
                fields.select(F.col("field_id").alias("input_field_id"), F.col("topic_id").alias("ftopic")),
                "input_field_id",
            )
            .where(F.col("ftopic") != F.col("input_topic_id"))
            .select(
                F.lit("input_field_not_in_input_topic").alias("problem"),
                F.col("input_field_id").alias("item_id"),
                "pipeline_id",
            )
        )
        untyped = fields.where(F.col("field_type").isNull()).select(
            F.lit("field_type_missing").alias("problem"),
            F.col("field_id").alias("item_id"),
            F.lit(None).cast("bigint").alias("pipeline_id"),
        )
        routed = self.route_config.select(F.col("input_topic_id").alias("topic_id")).unionByName(
            self.route_config.select(F.col("output_topic_id").alias("topic_id"))
        )
        unrouted = self.topic_catalog.join(routed, "topic_id", "left_anti").select(
            F.lit("topic_without_route").alias("problem"),
            F.col("topic_id").alias("item_id"),
            F.lit(None).cast("bigint").alias("pipeline_id"),
        )
        return unknown_out.unionByName(unknown_fn).unionByName(misplaced).unionByName(
            untyped
        ).unionByName(unrouted).distinct()


def group_concat(values) -> "F.Column":
    """Comma-join of a group's non-NULL values in ascending order; '' for an all-NULL group."""
    return F.array_join(F.array_sort(F.collect_list(values)), ",")


# DuckDB statements of the same results over the catalog tables (as views
# named like the tables); the tests run them as an independent check.

EXPLODED_FIELD_IDS_SQL = """
SELECT pipeline_id, TRY_CAST(trim(input_field_ids) AS BIGINT) AS input_field_id,
       TRY_CAST(trim(f) AS BIGINT) AS output_field_id, udf_id
FROM transform_rules, unnest(string_split(output_field_ids, ',')) AS t(f)
WHERE TRY_CAST(trim(f) AS BIGINT) IS NOT NULL
"""

RESOLVED_VALIDATION_RULES_SQL = """
SELECT v.pipeline_id, t.topic_name AS input_topic, v.filter_sql
FROM validation_rules v
JOIN route_config r ON r.pipeline_id = v.pipeline_id
JOIN topic_catalog t ON t.topic_id = r.input_topic_id
"""

_RESOLVED_RULES_CTE = """
resolved AS (
  SELECT tr.pipeline_id, it.topic_name AS input_topic, ot.topic_name AS output_topic,
         r.output_topic_id, f.field_id AS input_field_id, f.field_name AS input_field,
         tr.output_field_ids, u.udf_name
  FROM transform_rules tr
  JOIN topic_fields f ON f.field_id = TRY_CAST(trim(tr.input_field_ids) AS BIGINT)
  JOIN route_config r ON r.pipeline_id = tr.pipeline_id
  JOIN topic_catalog ot ON ot.topic_id = r.output_topic_id
  JOIN topic_catalog it ON it.topic_id = f.topic_id
  LEFT JOIN udf_catalog u ON u.udf_id = tr.udf_id
),
outputs AS (
  SELECT s.pipeline_id, s.input_topic, s.output_topic, s.input_field_id, s.input_field, s.udf_name,
         o.field_id AS output_field_id, o.field_name AS output_field, o.field_type AS output_type
  FROM resolved s, unnest(string_split(s.output_field_ids, ',')) AS t(f)
  JOIN topic_fields o ON o.field_id = TRY_CAST(trim(t.f) AS BIGINT) AND o.topic_id = s.output_topic_id
),
fanout AS (
  SELECT input_topic, udf_name, count(*) AS n FROM outputs WHERE udf_name IS NOT NULL
  GROUP BY input_topic, udf_name
),
kinds AS (
  SELECT s.pipeline_id, s.input_field_id, s.udf_name,
         CASE WHEN s.udf_name IS NULL THEN 'plain' WHEN f.n > 1 THEN 'many' ELSE 'one' END AS kind
  FROM resolved s LEFT JOIN fanout f ON f.input_topic = s.input_topic AND f.udf_name = s.udf_name
)
"""

RESOLVED_TRANSFORM_RULES_SQL = f"""
WITH {_RESOLVED_RULES_CTE}
SELECT pipeline_id, input_topic, output_topic, input_field_id, input_field, output_field_ids, udf_name
FROM resolved
"""

RESOLVED_OUTPUT_FIELDS_SQL = f"WITH {_RESOLVED_RULES_CTE} SELECT * FROM outputs"

FUNCTION_FANOUT_SQL = f"WITH {_RESOLVED_RULES_CTE} SELECT * FROM fanout"

CLASSIFIED_RULES_SQL = f"WITH {_RESOLVED_RULES_CTE} SELECT * FROM kinds"

FIELDS_BY_FANOUT_SQL = f"""
WITH {_RESOLVED_RULES_CTE}
SELECT o.output_topic, o.output_field_id, o.output_field, k.kind
FROM outputs o JOIN kinds k ON k.pipeline_id = o.pipeline_id AND k.input_field_id = o.input_field_id
WHERE k.kind IN ('many', 'one')
"""

UNION_OUTPUT_FIELDS_SQL = f"""
WITH {_RESOLVED_RULES_CTE},
both_kinds AS (
  SELECT output_topic, output_field_id, output_field FROM outputs WHERE udf_name IS NULL
  UNION ALL
  SELECT output_topic, output_field_id, output_field FROM outputs WHERE udf_name IS NOT NULL
)
SELECT output_topic, string_agg(output_field, ',' ORDER BY output_field_id) AS columns
FROM both_kinds GROUP BY output_topic
"""

GROUP_CONCAT_FIELDS_SQL = f"""
WITH {_RESOLVED_RULES_CTE}
SELECT output_topic, coalesce(string_agg(output_field, ',' ORDER BY output_field), '') AS fields
FROM outputs GROUP BY output_topic
"""

DISTINCT_ROUTES_SQL = f"WITH {_RESOLVED_RULES_CTE} SELECT DISTINCT input_topic, output_topic FROM resolved"

RULE_LINEAGE_SQL = f"""
WITH {_RESOLVED_RULES_CTE},
per_rule AS (
  SELECT pipeline_id, input_field_id, count(DISTINCT output_field_id) AS k FROM outputs GROUP BY ALL
)
SELECT DISTINCT o.output_topic, o.output_field,
       CASE WHEN o.udf_name IS NULL THEN o.input_field
            WHEN p.k > 1 THEN o.udf_name || '(' || o.input_field || ')[''' || o.output_field || ''']'
            ELSE o.udf_name || '(' || o.input_field || ')' END AS source
FROM outputs o JOIN per_rule p USING (pipeline_id, input_field_id)
"""

CATALOG_PROBLEMS_SQL = """
WITH rules AS (
  SELECT tr.*, r.input_topic_id, r.output_topic_id, TRY_CAST(trim(tr.input_field_ids) AS BIGINT) AS fid
  FROM transform_rules tr JOIN route_config r ON r.pipeline_id = tr.pipeline_id
)
SELECT DISTINCT * FROM (
  SELECT 'unknown_output_field' AS problem, TRY_CAST(trim(t.f) AS BIGINT) AS item_id, r.pipeline_id
  FROM rules r, unnest(string_split(r.output_field_ids, ',')) AS t(f)
  WHERE TRY_CAST(trim(t.f) AS BIGINT) IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM topic_fields o WHERE o.field_id = TRY_CAST(trim(t.f) AS BIGINT) AND o.topic_id = r.output_topic_id)
  UNION ALL
  SELECT 'unknown_function', tr.udf_id, tr.pipeline_id FROM transform_rules tr
  WHERE tr.udf_id IS NOT NULL AND tr.udf_id NOT IN (SELECT udf_id FROM udf_catalog)
  UNION ALL
  SELECT 'input_field_not_in_input_topic', r.fid, r.pipeline_id
  FROM rules r JOIN topic_fields f ON f.field_id = r.fid WHERE f.topic_id <> r.input_topic_id
  UNION ALL
  SELECT 'field_type_missing', field_id, NULL FROM topic_fields WHERE field_type IS NULL
  UNION ALL
  SELECT 'topic_without_route', topic_id, NULL FROM topic_catalog
  WHERE topic_id NOT IN (SELECT input_topic_id FROM route_config UNION SELECT output_topic_id FROM route_config)
)
"""
