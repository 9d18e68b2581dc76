"""Jobs over report lookups and the watchlist join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacticlens.functions.extract import technique_from_tag as tag_technique
from tacticlens.operators import joins as J
from tacticlens.operators import watchlist as W
from tacticlens.operators.unnest import explode_report_tags as explode_tags
from tacticlens.plans import reference_sql as R
from tacticlens.operators.coverage import technique_coverage as coverage
from tacticlens.operators.enrichment import enrich_alerts
from tacticlens.operators.filters import filter_lookback, lookback_start
from tacticlens.operators.report_history import reports_at_alert_time
from tacticlens.plans.common import DEFAULT_AS_OF, current_alerts, current_reports, work_folder
from tacticlens.sources import reports as S
from tacticlens.tables import read_report_docs, read_techniques

_TAG_ID_SQL = "upper(nullif(regexp_extract({0}, '([tT][0-9]{{4}})', 1), ''))"

REPORT_COLUMNS_SQL = ("report_id, report_title, report_description, report_severity, report_timestamp, "
                      "report_link, report_visibility, report_tags, report_meta_feed, report_meta_category, fetched_at")


def parse_report_docs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write one current report per report id, and set unusable answers aside with the reason.

    Returns the table ``out/reports`` as written; the others are in ``out/quarantine``.
    """
    out = out or work_folder(spark, "reports")
    S.invalid_report_docs(read_report_docs(spark, folder)).write.mode("overwrite").parquet(f"{out}/quarantine")
    current_reports(spark, folder).write.mode("overwrite").parquet(f"{out}/reports")
    return spark.read.parquet(f"{out}/reports")


PARSE_REPORT_DOCS_SQL = R.with_steps(R.VALID_REPORT_DOCS, R.CURRENT_REPORTS) + \
    f"SELECT {REPORT_COLUMNS_SQL} FROM current_reports"


def invalid_report_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lookups whose answer is not a usable report, with the reason."""
    return S.invalid_report_docs(read_report_docs(spark, folder))


INVALID_REPORT_DOCS_SQL = R.with_steps(R.VALID_REPORT_DOCS) + """SELECT DISTINCT requested_id, fetched_at, http_status, reason
FROM report_answers WHERE reason IS NOT NULL"""


def flatten_report_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid answer as flat ``report_`` columns."""
    return S.flatten_report_fields(read_report_docs(spark, folder))


FLATTEN_REPORT_FIELDS_SQL = R.with_steps(R.VALID_REPORT_DOCS) + \
    f"SELECT requested_id, {REPORT_COLUMNS_SQL} FROM report_fields"


def matched_report_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Report tags that name a technique id, with the id."""
    return W.tag_techniques(current_reports(spark, folder))


_REPORT_TAGS_SQL = """report_tag_rows AS (
    SELECT report_id, CAST(_t - 1 AS INTEGER) AS tag_pos, report_tags[_t] AS tag
    FROM (SELECT *, unnest(generate_series(1, len(report_tags))) AS _t FROM current_reports
          WHERE len(report_tags) > 0)
)"""

MATCHED_REPORT_TAGS_SQL = R.with_steps(R.VALID_REPORT_DOCS, R.CURRENT_REPORTS, _REPORT_TAGS_SQL) + \
    f"SELECT * FROM (SELECT *, {_TAG_ID_SQL.format('tag')} AS technique_id FROM report_tag_rows) " \
    "WHERE technique_id IS NOT NULL"


def technique_from_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct report tag and the technique id it names, if any."""
    tags = current_reports(spark, folder).select(F.explode("report_tags").alias("tag")).where(
        F.col("tag").isNotNull()).distinct()
    return tags.select("tag", tag_technique("tag").alias("technique_id"))


TECHNIQUE_FROM_TAG_SQL = R.with_steps(R.VALID_REPORT_DOCS, R.CURRENT_REPORTS, _REPORT_TAGS_SQL) + \
    f"SELECT DISTINCT tag, {_TAG_ID_SQL.format('tag')} AS technique_id FROM report_tag_rows WHERE tag IS NOT NULL"


def explode_report_tags(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tag of each current report, the whole tag list beside it."""
    return explode_tags(current_reports(spark, folder).select("report_id", "report_tags"))


EXPLODE_REPORT_TAGS_SQL = R.with_steps(R.VALID_REPORT_DOCS, R.CURRENT_REPORTS) + """SELECT report_id, report_tags,
       CAST(_t - 1 AS INTEGER) AS tag_pos, report_tags[_t] AS ex_tags
FROM (SELECT *, unnest(CASE WHEN coalesce(len(report_tags), 0) = 0 THEN [NULL::BIGINT]
                            ELSE generate_series(1, len(report_tags)) END) AS _t FROM current_reports)"""


def join_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Current alerts joined to the current reports their ``report_id`` names."""
    return J.join_reports(current_alerts(spark, folder), current_reports(spark, folder))


JOIN_REPORTS_SQL = R.REPORT_STEPS + """SELECT a.*, r.* EXCLUDE (report_id)
FROM current_alerts a JOIN current_reports r ON a.report_id = r.report_id"""


def referenced_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Current reports named by at least one current alert."""
    return J.referenced_reports(current_reports(spark, folder), current_alerts(spark, folder))


REFERENCED_REPORTS_SQL = R.REPORT_STEPS + f"""SELECT {REPORT_COLUMNS_SQL} FROM current_reports
WHERE report_id IN (SELECT report_id FROM current_alerts)"""


def unresolved_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Report ids named by current alerts without a valid report."""
    return J.unresolved_reports(current_alerts(spark, folder), current_reports(spark, folder))


UNRESOLVED_REPORTS_SQL = R.REPORT_STEPS + """SELECT DISTINCT report_id FROM current_alerts
WHERE report_id IS NOT NULL AND report_id NOT IN (SELECT report_id FROM current_reports)"""


def watchlist_alert_techniques(spark: SparkSession, folder: str) -> DataFrame:
    """Per current alert with a valid report, the technique ids its report's tags name.

    Tags are resolved per report first; alerts then join that small table,
    reading only their id and report id.
    """
    alerts = current_alerts(spark, folder).select("id", "report_id").where(F.col("report_id").isNotNull())
    per_report = W.report_techniques(current_reports(spark, folder))
    return alerts.join(per_report, "report_id", "inner").select("id", "report_id", "technique_id")


_REPORT_TECHNIQUES_SQL = """report_techniques AS (
    SELECT DISTINCT report_id, technique_id FROM (
        SELECT report_id, """ + _TAG_ID_SQL.format("tag") + """ AS technique_id FROM report_tag_rows)
    WHERE technique_id IS NOT NULL
)"""

WATCHLIST_ALERT_TECHNIQUES_SQL = R.with_steps(
    R.CURRENT_ALERTS, R.VALID_REPORT_DOCS, R.CURRENT_REPORTS, _REPORT_TAGS_SQL, _REPORT_TECHNIQUES_SQL) + \
    """SELECT a.id, a.report_id, t.technique_id FROM current_alerts a
JOIN report_techniques t ON a.report_id = t.report_id"""


def watchlist_technique_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per technique id named by reports: distinct matched alerts and reports."""
    rows = watchlist_alert_techniques(spark, folder)
    # Each alert names one report, so it has at most one row per technique.
    return rows.groupBy("technique_id").agg(F.count("*").alias("alerts"), F.count_distinct("report_id").alias("reports"))


WATCHLIST_TECHNIQUE_COUNTS_SQL = R.with_steps(
    R.CURRENT_ALERTS, R.VALID_REPORT_DOCS, R.CURRENT_REPORTS, _REPORT_TAGS_SQL, _REPORT_TECHNIQUES_SQL) + \
    """SELECT t.technique_id, count(DISTINCT a.id) AS alerts, count(DISTINCT a.report_id) AS reports
FROM current_alerts a JOIN report_techniques t ON a.report_id = t.report_id GROUP BY t.technique_id"""


def report_tag_techniques(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct technique ids in the tags of referenced reports."""
    return W.report_tag_techniques(current_alerts(spark, folder), current_reports(spark, folder))


_REFERENCED_TAG_TECHNIQUES_SQL = """referenced_tag_techniques AS (
    SELECT DISTINCT technique_id FROM report_techniques
    WHERE report_id IN (SELECT report_id FROM current_alerts)
)"""

REPORT_TAG_TECHNIQUES_SQL = R.with_steps(
    R.CURRENT_ALERTS, R.VALID_REPORT_DOCS, R.CURRENT_REPORTS, _REPORT_TAGS_SQL, _REPORT_TECHNIQUES_SQL,
    _REFERENCED_TAG_TECHNIQUES_SQL) + "SELECT technique_id FROM referenced_tag_techniques"


def unknown_report_techniques(spark: SparkSession, folder: str) -> DataFrame:
    """Technique ids in referenced report tags that no catalog row carries."""
    named = report_tag_techniques(spark, folder)
    catalog = read_techniques(spark, folder).select("technique_id")
    return named.join(catalog, "technique_id", "left_anti")


UNKNOWN_REPORT_TECHNIQUES_SQL = R.with_steps(
    R.CURRENT_ALERTS, R.VALID_REPORT_DOCS, R.CURRENT_REPORTS, _REPORT_TAGS_SQL, _REPORT_TECHNIQUES_SQL,
    _REFERENCED_TAG_TECHNIQUES_SQL) + \
    "SELECT technique_id FROM referenced_tag_techniques WHERE technique_id NOT IN (SELECT technique_id FROM techniques)"


def report_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per referenced report with a valid answer: distinct alerts, devices and tenants, newest alert."""
    return W.report_activity(current_alerts(spark, folder), current_reports(spark, folder))


REPORT_ACTIVITY_SQL = R.REPORT_STEPS + """SELECT a.report_id, r.report_title, count(DISTINCT a.id) AS alerts,
       count(DISTINCT a.device_name) AS devices, count(DISTINCT a.org_key) AS tenants,
       max(a.create_time) AS newest_alert
FROM current_alerts a JOIN current_reports r ON a.report_id = r.report_id
GROUP BY a.report_id, r.report_title ORDER BY alerts DESC, a.report_id"""


def technique_coverage(spark: SparkSession, folder: str, days: int = 7, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per live top-level technique: recent alerts that show it, reports that watch for it, and whether it is a gap."""
    recent = filter_lookback(current_alerts(spark, folder, lookback_start(days, as_of)), days, as_of)
    catalog = read_techniques(spark, folder)
    return coverage(catalog, enrich_alerts(recent, catalog), recent, current_reports(spark, folder))


TECHNIQUE_COVERAGE_SQL = R.with_steps(
    R.CURRENT_ALERTS, R.INDICATOR_ROWS, R.TTP_ROWS, R.TECHNIQUE_ROWS, R.ENRICHED, R.VALID_REPORT_DOCS, R.CURRENT_REPORTS,
    _REPORT_TAGS_SQL, _REPORT_TECHNIQUES_SQL) + """, recent AS (
    SELECT id, report_id FROM current_alerts WHERE create_time BETWEEN TIMESTAMPTZ '2026-08-25 00:00:00+00' AND TIMESTAMPTZ '2026-09-01 00:00:00+00'
), counted AS (
    SELECT c.technique_id, c.technique,
           (SELECT count(DISTINCT e.id) FROM enriched e WHERE e.technique_id = c.technique_id AND e.id IN (SELECT id FROM recent)) AS analytics_alerts,
           (SELECT count(DISTINCT a.id) FROM recent a JOIN report_techniques r ON a.report_id = r.report_id
            WHERE r.technique_id = c.technique_id) AS watchlist_alerts,
           (SELECT count(DISTINCT r.report_id) FROM report_techniques r WHERE r.technique_id = c.technique_id) AS reports
    FROM (SELECT DISTINCT technique_id, technique FROM technique_rows) c
)
SELECT *, CASE WHEN analytics_alerts + watchlist_alerts > 0 THEN 'seen' WHEN reports > 0 THEN 'watched' ELSE 'gap' END AS status FROM counted"""


def report_at_alert_time(spark: SparkSession, folder: str) -> DataFrame:
    """What each alert's report said when the alert was created, so that later edits don't rewrite past findings."""
    return reports_at_alert_time(current_alerts(spark, folder), S.report_answers(read_report_docs(spark, folder)))


REPORT_AT_ALERT_TIME_SQL = R.with_steps(R.CURRENT_ALERTS, R.VALID_REPORT_DOCS) + f""", answers AS (
    SELECT report_id, fetched_at, body, report_title, list_sort(list_distinct(list_filter(
        list_transform(coalesce(report_tags, []), lambda tag: {_TAG_ID_SQL.format('tag')}), lambda t: t IS NOT NULL))) AS techniques
    FROM report_fields
), newest AS (
    SELECT report_id, techniques FROM answers QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY fetched_at DESC, body DESC) = 1
)
SELECT a.id, a.report_id, r.fetched_at, r.report_title, r.techniques AS techniques_then, n.techniques AS techniques_now
FROM current_alerts a LEFT JOIN answers r ON r.report_id = a.report_id AND r.fetched_at <= a.create_time
LEFT JOIN newest n ON n.report_id = a.report_id
WHERE a.report_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY r.fetched_at DESC NULLS LAST, r.body DESC) = 1"""
