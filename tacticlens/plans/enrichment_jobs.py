"""Jobs over the enriched table: the table itself, projections, triage rankings, catalog drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacticlens.operators import filters as FL
from tacticlens.operators import topk
from tacticlens.operators.enrichment import technique_dimension, ttp_rows
from tacticlens.plans import reference_sql as R
from tacticlens.plans.common import current_alerts, enriched_alerts
from tacticlens.schemas import LAYER_COLUMNS
from tacticlens.tables import read_techniques


def enrich_alerts(spark: SparkSession, folder: str, alert_type: str = "CB_ANALYTICS") -> DataFrame:
    """Current alerts of one type x indicator x TTP tag x tactic of the tagged technique."""
    return enriched_alerts(spark, folder, alert_type)


ENRICH_ALERTS_SQL = R.ENRICHED_STEPS + "SELECT * FROM enriched"


def filter_technique_name(spark: SparkSession, folder: str, name: str = "Account Manipulation") -> DataFrame:
    """Enriched rows of one technique display name."""
    return FL.filter_technique(enriched_alerts(spark, folder), name)


FILTER_TECHNIQUE_NAME_SQL = R.ENRICHED_STEPS + "SELECT * FROM enriched WHERE technique = 'Account Manipulation'"


def layer_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows narrowed to the columns the layer documents use."""
    return FL.project_layer_columns(enriched_alerts(spark, folder))


LAYER_COLUMNS_SQL = R.ENRICHED_STEPS + "SELECT " + ", ".join(LAYER_COLUMNS) + " FROM enriched"

_TOP_ORDER_SQL = "severity DESC NULLS LAST, id NULLS FIRST, indicator_pos NULLS FIRST, " \
    "ttp_pos NULLS FIRST, tactic_pos NULLS FIRST"


def top_by_severity(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` enriched rows of highest severity."""
    return topk.top_by_severity(enriched_alerts(spark, folder), n)


TOP_BY_SEVERITY_SQL = R.ENRICHED_STEPS + f"""SELECT *, CAST(row_number() OVER (ORDER BY {_TOP_ORDER_SQL}) AS INTEGER) AS rank
FROM enriched ORDER BY rank LIMIT 5"""


def top_high_severity(spark: SparkSession, folder: str, minimum: int = 8, n: int = 5) -> DataFrame:
    """The ``n`` highest-severity enriched rows at or above ``minimum``."""
    return topk.top_high_severity(enriched_alerts(spark, folder), minimum, n)


TOP_HIGH_SEVERITY_SQL = R.ENRICHED_STEPS + f"""SELECT *, CAST(row_number() OVER (ORDER BY {_TOP_ORDER_SQL}) AS INTEGER) AS rank
FROM enriched WHERE severity >= 8 ORDER BY rank LIMIT 5"""


def top_for_technique(spark: SparkSession, folder: str, name: str = "Account Manipulation", n: int = 5) -> DataFrame:
    """The ``n`` highest-severity enriched rows of one technique name."""
    return topk.top_for_technique(enriched_alerts(spark, folder), name, n)


TOP_FOR_TECHNIQUE_SQL = R.ENRICHED_STEPS + f"""SELECT *, CAST(row_number() OVER (ORDER BY {_TOP_ORDER_SQL}) AS INTEGER) AS rank
FROM enriched WHERE technique = 'Account Manipulation' ORDER BY rank LIMIT 5"""


def unmatched_ttp_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Technique ids in analytics alert tags that the live top-level catalog lacks, with why.

    Tag rows are counted per id first, so only one row per distinct id meets
    the (broadcast) catalog.
    """
    catalog = read_techniques(spark, folder)
    tags = ttp_rows(FL.filter_alert_type(current_alerts(spark, folder), "CB_ANALYTICS")).where(
        F.col("mitre_technique").isNotNull())
    per_id = tags.groupBy("mitre_technique").agg(
        F.count(F.lit(1)).alias("tag_rows"), F.count_distinct("id").alias("alerts"))
    live = technique_dimension(catalog).select("technique_id").distinct()
    missing = per_id.join(live, per_id["mitre_technique"] == live["technique_id"], "left_anti")
    flags = catalog.groupBy("technique_id").agg(
        F.max(F.coalesce("revoked", F.lit(False))).alias("_revoked"),
        F.max(F.coalesce("x_mitre_is_subtechnique", F.lit(True))).alias("_sub"))
    joined = missing.join(flags, missing["mitre_technique"] == flags["technique_id"], "left")
    status = (F.when(F.col("_revoked"), F.lit("revoked"))
              .when(F.col("_sub"), F.lit("subtechnique"))
              .otherwise(F.lit("unknown")))
    return joined.select("mitre_technique", status.alias("status"), "tag_rows", "alerts")


UNMATCHED_TTP_TAGS_SQL = R.with_steps(R.CURRENT_ALERTS, R.INDICATOR_ROWS, R.TTP_ROWS, R.TECHNIQUE_ROWS) + """,
tags AS (
    SELECT id, nullif(regexp_extract(threat_indicators_ttps, 'MITRE_([^_]*)_', 1), '') AS mitre_technique
    FROM ttp_rows WHERE type = 'CB_ANALYTICS'
)
SELECT mitre_technique,
       CASE WHEN EXISTS (SELECT 1 FROM techniques c WHERE c.technique_id = mitre_technique AND c.revoked)
                THEN 'revoked'
            WHEN EXISTS (SELECT 1 FROM techniques c WHERE c.technique_id = mitre_technique
                         AND coalesce(c.x_mitre_is_subtechnique, true))
                THEN 'subtechnique'
            ELSE 'unknown' END AS status,
       count(*) AS tag_rows, count(DISTINCT id) AS alerts
FROM tags
WHERE mitre_technique IS NOT NULL
  AND mitre_technique NOT IN (SELECT technique_id FROM technique_rows)
GROUP BY mitre_technique"""
