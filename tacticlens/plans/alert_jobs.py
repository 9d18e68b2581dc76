"""Jobs over current alerts: filters, the alert search, pages, groups and unnesting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacticlens.functions.extract import alert_action_label
from tacticlens.functions.extract import technique_from_ttp as ttp_technique
from tacticlens.operators import aggregates as A
from tacticlens.operators import filters as FL
from tacticlens.operators import topk
from tacticlens.operators.joins import distinct_report_ids as distinct_ids
from tacticlens.operators.search import ALERT_SEARCH_ROWS
from tacticlens.operators.search import search_alerts as search
from tacticlens.operators.unnest import explode_ttps as explode_tags
from tacticlens.operators.unnest import flatten_indicators as flatten
from tacticlens.plans import reference_sql as R
from tacticlens.plans.common import DEFAULT_AS_OF, current_alerts
from tacticlens.schemas import ALERT_COLUMNS



def filter_alert_type(spark: SparkSession, folder: str, alert_type: str = "CB_ANALYTICS") -> DataFrame:
    """Current alerts of one type; ``ALL`` keeps every type."""
    return FL.filter_alert_type(current_alerts(spark, folder), alert_type)


FILTER_ALERT_TYPE_SQL = R.with_steps(R.CURRENT_ALERTS) + "SELECT * FROM current_alerts WHERE type = 'CB_ANALYTICS'"


def filter_min_severity(spark: SparkSession, folder: str, minimum: int = 1) -> DataFrame:
    """Current alerts with ``severity >= minimum``."""
    return FL.filter_min_severity(current_alerts(spark, folder), minimum)


FILTER_MIN_SEVERITY_SQL = R.with_steps(R.CURRENT_ALERTS) + "SELECT * FROM current_alerts WHERE severity >= 1"


def filter_lookback(spark: SparkSession, folder: str, days: int = 7, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current alerts created in the ``days`` before ``as_of``, both ends included."""
    return FL.filter_lookback(current_alerts(spark, folder, FL.lookback_start(days, as_of)), days, as_of)


FILTER_LOOKBACK_SQL = R.with_steps(R.CURRENT_ALERTS) + """SELECT * FROM current_alerts
WHERE create_time BETWEEN TIMESTAMPTZ '2026-09-01 00:00:00+00' - INTERVAL 7 DAY
                      AND TIMESTAMPTZ '2026-09-01 00:00:00+00'"""


def sort_alert_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Current alerts with columns in name order, the watchlist export layout."""
    return FL.sort_columns(current_alerts(spark, folder))


SORT_ALERT_COLUMNS_SQL = R.with_steps(R.CURRENT_ALERTS) + "SELECT " + ", ".join(sorted(ALERT_COLUMNS)) + \
    " FROM current_alerts"


def search_alerts(spark: SparkSession, folder: str, alert_type: str = "CB_ANALYTICS", minimum: int = 1,
                  days: int = 7, as_of=DEFAULT_AS_OF, group_by=None, start: int = 0,
                  rows: int | None = ALERT_SEARCH_ROWS) -> DataFrame:
    """The alert search: type, minimum severity and lookback, optional grouping, one page."""
    return search(current_alerts(spark, folder, FL.lookback_start(days, as_of)), alert_type, minimum, days, as_of, group_by, rows, start)


SEARCH_ALERTS_SQL = R.with_steps(R.CURRENT_ALERTS) + """SELECT *, CAST(row_number() OVER (
        ORDER BY first_event_time DESC NULLS LAST, id ASC) - 1 AS BIGINT) AS position
FROM current_alerts
WHERE type = 'CB_ANALYTICS' AND severity >= 1
  AND create_time BETWEEN TIMESTAMPTZ '2026-09-01 00:00:00+00' - INTERVAL 7 DAY
                      AND TIMESTAMPTZ '2026-09-01 00:00:00+00'
ORDER BY position LIMIT 9999"""


def page_alerts(spark: SparkSession, folder: str, start: int = 0, rows: int = ALERT_SEARCH_ROWS) -> DataFrame:
    """One page of current alerts, newest first event first."""
    return topk.page_alerts(current_alerts(spark, folder), rows=rows, start=start)


PAGE_ALERTS_SQL = R.with_steps(R.CURRENT_ALERTS) + """SELECT *, CAST(row_number() OVER (
        ORDER BY first_event_time DESC NULLS LAST, id ASC) - 1 AS BIGINT) AS position
FROM current_alerts ORDER BY position LIMIT 9999"""


def collapse_alert_groups(spark: SparkSession, folder: str, keys=("device_username", "reason")) -> DataFrame:
    """One representative (newest) current alert per group of equal keys, with the group size."""
    return A.collapse_alert_groups(current_alerts(spark, folder), list(keys))


COLLAPSE_ALERT_GROUPS_SQL = R.with_steps(R.CURRENT_ALERTS) + """SELECT * EXCLUDE (_rank) FROM (
    SELECT *, count(*) OVER (PARTITION BY device_username, reason) AS group_size,
           row_number() OVER (PARTITION BY device_username, reason
                              ORDER BY first_event_time DESC NULLS LAST, id ASC) AS _rank
    FROM current_alerts) WHERE _rank = 1"""


def alert_action_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each current alert's display label: id and sensor action in parentheses."""
    return current_alerts(spark, folder).select("id", "sensor_action",
                                                alert_action_label("id", "sensor_action").alias("label"))


ALERT_ACTION_LABELS_SQL = R.with_steps(R.CURRENT_ALERTS) + """SELECT id, sensor_action,
    id || coalesce(' (' || sensor_action || ')', '') AS label FROM current_alerts"""


def flatten_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """One row per threat indicator of each current alert (every type)."""
    return flatten(current_alerts(spark, folder))


FLATTEN_INDICATORS_SQL = R.with_steps(R.CURRENT_ALERTS, R.INDICATOR_ROWS) + "SELECT * FROM indicator_rows"


def explode_ttps(spark: SparkSession, folder: str) -> DataFrame:
    """One row per TTP tag of each indicator; an indicator without tags keeps one row."""
    return explode_tags(flatten(current_alerts(spark, folder)))


EXPLODE_TTPS_SQL = R.with_steps(R.CURRENT_ALERTS, R.INDICATOR_ROWS, R.TTP_ROWS) + "SELECT * FROM ttp_rows"


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` TTP rows by id, indicator and tag position."""
    order = [F.col("id").asc_nulls_first(), F.col("indicator_pos").asc_nulls_first(),
             F.col("ttp_pos").asc_nulls_first()]
    return topk.preview(explode_ttps(spark, folder), order, n)


PREVIEW_ROWS_SQL = R.with_steps(R.CURRENT_ALERTS, R.INDICATOR_ROWS, R.TTP_ROWS) + """SELECT *,
    CAST(row_number() OVER (ORDER BY id NULLS FIRST, indicator_pos NULLS FIRST, ttp_pos NULLS FIRST) AS INTEGER) AS rank
FROM ttp_rows ORDER BY rank LIMIT 5"""


def technique_from_ttp(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct indicator tag of current alerts, the technique id inside it, and its uses."""
    tags = (current_alerts(spark, folder)
            .select(F.explode("threat_indicators").alias("_ind"))
            .select(F.explode("_ind.ttps").alias("tag"))
            .where(F.col("tag").isNotNull()))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("uses")).select(
        "tag", ttp_technique("tag").alias("mitre_technique"), "uses")


TECHNIQUE_FROM_TTP_SQL = R.with_steps(R.CURRENT_ALERTS, R.INDICATOR_ROWS, R.TTP_ROWS) + """SELECT
    threat_indicators_ttps AS tag,
    nullif(regexp_extract(threat_indicators_ttps, 'MITRE_([^_]*)_', 1), '') AS mitre_technique,
    count(*) AS uses
FROM ttp_rows WHERE threat_indicators_ttps IS NOT NULL GROUP BY threat_indicators_ttps"""


def distinct_report_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct non-null report ids current alerts name."""
    return distinct_ids(current_alerts(spark, folder))


DISTINCT_REPORT_IDS_SQL = R.with_steps(R.CURRENT_ALERTS) + \
    "SELECT DISTINCT report_id FROM current_alerts WHERE report_id IS NOT NULL"
