"""Count series, scores and per-technique lists over the enriched table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tacticlens.operators import aggregates as A
from tacticlens.operators import filters as FL
from tacticlens.plans import reference_sql as R
from tacticlens.operators.incidents import device_incidents as incidents
from tacticlens.operators.sequences import technique_sequences as sequences
from tacticlens.operators.sequences import technique_times
from tacticlens.plans.common import DEFAULT_AS_OF, current_alerts, enriched_alerts, shared_folder

E = R.ENRICHED_STEPS

# Newest first, nulls last: the order of alert and device lists.
_NEWEST_FIRST = "first_event_time DESC NULLS LAST"


def count_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows per severity (the severity bar chart)."""
    return A.count_by_severity(enriched_alerts(spark, folder))


COUNT_BY_SEVERITY_SQL = E + """SELECT severity, count(*) AS count FROM enriched
WHERE severity IS NOT NULL GROUP BY severity ORDER BY severity"""


def count_by_tactic(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows per tactic (the tactic bar chart)."""
    return A.count_by_tactic(enriched_alerts(spark, folder))


COUNT_BY_TACTIC_SQL = E + """SELECT tactic, count(*) AS count FROM enriched
WHERE tactic IS NOT NULL GROUP BY tactic ORDER BY count, tactic"""


def count_by_technique(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows per technique display name (the technique bar chart)."""
    return A.count_by_technique(enriched_alerts(spark, folder))


COUNT_BY_TECHNIQUE_SQL = E + """SELECT technique, count(*) AS count FROM enriched
WHERE technique IS NOT NULL GROUP BY technique ORDER BY count, technique"""


def tactic_radar_series(spark: SparkSession, folder: str) -> DataFrame:
    """Tactic counts as parallel lists ``theta`` and ``r`` (the radar chart)."""
    return A.tactic_radar_series(A.count_by_tactic(enriched_alerts(spark, folder)))


TACTIC_RADAR_SERIES_SQL = E + """, counts AS (
    SELECT tactic, count(*) AS count FROM enriched WHERE tactic IS NOT NULL GROUP BY tactic)
SELECT coalesce(list(tactic ORDER BY count, tactic), []) AS theta,
       coalesce(list(count ORDER BY count, tactic), []) AS r FROM counts"""


def technique_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows per technique id (the score layer's scores)."""
    return A.technique_scores(enriched_alerts(spark, folder))


TECHNIQUE_SCORES_SQL = E + """SELECT technique_id, count(*) AS count FROM enriched
GROUP BY technique_id ORDER BY count, technique_id"""


def max_technique_score(spark: SparkSession, folder: str) -> DataFrame:
    """The largest technique score."""
    return A.max_technique_score(enriched_alerts(spark, folder))


MAX_TECHNIQUE_SCORE_SQL = E + """SELECT max(count) AS max_count FROM (
    SELECT technique_id, count(*) AS count FROM enriched GROUP BY technique_id)"""


def tactic_technique_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (tactic, technique_id) pairs of enriched rows."""
    return A.tactic_technique_pairs(enriched_alerts(spark, folder))


TACTIC_TECHNIQUE_PAIRS_SQL = E + "SELECT DISTINCT tactic, technique_id FROM enriched"


def devices_by_technique(spark: SparkSession, folder: str) -> DataFrame:
    """Affected devices of each (tactic, technique), newest first."""
    return A.devices_by_technique(enriched_alerts(spark, folder))


DEVICES_BY_TECHNIQUE_SQL = E + """, per_device AS (
    SELECT tactic, technique_id, device_name, max(first_event_time) AS newest
    FROM enriched WHERE tactic IS NOT NULL GROUP BY tactic, technique_id, device_name)
SELECT tactic, technique_id,
       coalesce(list(device_name ORDER BY newest DESC NULLS LAST, device_name)
                FILTER (WHERE device_name IS NOT NULL), []) AS devices,
       coalesce(string_agg(device_name, ', ' ORDER BY newest DESC NULLS LAST, device_name)
                FILTER (WHERE device_name IS NOT NULL), '') AS devices_text
FROM per_device GROUP BY tactic, technique_id"""


def alert_actions_by_technique(spark: SparkSession, folder: str) -> DataFrame:
    """Per technique, distinct alerts labelled with their sensor action, newest first."""
    return A.alert_actions_by_technique(enriched_alerts(spark, folder))


ALERT_ACTIONS_BY_TECHNIQUE_SQL = E + """, combos AS (
    SELECT technique_id, device_name, id, sensor_action, max(first_event_time) AS newest,
           id || coalesce(' (' || sensor_action || ')', '') AS label
    FROM enriched GROUP BY technique_id, device_name, id, sensor_action)
SELECT technique_id, count(*) AS score,
       list(label ORDER BY newest DESC NULLS LAST, label) AS alerts,
       string_agg(label, ',' || chr(10) || chr(10) ORDER BY newest DESC NULLS LAST, label) AS alerts_text
FROM combos GROUP BY technique_id"""


def alert_ids_by_technique(spark: SparkSession, folder: str) -> DataFrame:
    """Per technique, the alert id of every enriched row, newest first."""
    return A.alert_ids_by_technique(enriched_alerts(spark, folder))


ALERT_IDS_BY_TECHNIQUE_SQL = E + f"""SELECT technique_id, count(*) AS score,
       list(id ORDER BY {_NEWEST_FIRST}, id) AS alerts,
       string_agg(id, ',' || chr(10) || chr(10) ORDER BY {_NEWEST_FIRST}, id) AS alerts_text
FROM enriched GROUP BY technique_id"""

DEFAULT_MAX_ITEMS = 10


def capped_alert_ids_by_technique(spark: SparkSession, folder: str, max_items: int = DEFAULT_MAX_ITEMS) -> DataFrame:
    """Per technique, the newest ``max_items`` alert ids, scored by the full row count."""
    return A.alert_ids_by_technique(enriched_alerts(spark, folder), max_items=max_items)


CAPPED_ALERT_IDS_BY_TECHNIQUE_SQL = E + f"""SELECT technique_id, count(*) AS score,
       list(id ORDER BY {_NEWEST_FIRST}, id)[1:{DEFAULT_MAX_ITEMS}] AS alerts,
       array_to_string(list(id ORDER BY {_NEWEST_FIRST}, id)[1:{DEFAULT_MAX_ITEMS}], ',' || chr(10) || chr(10)) AS alerts_text
FROM enriched GROUP BY technique_id"""


def distinct_alerts_by_tactic(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct current alerts per tactic."""
    return A.distinct_alerts_by(enriched_alerts(spark, folder), "tactic")


DISTINCT_ALERTS_BY_TACTIC_SQL = E + """SELECT tactic, count(DISTINCT id) AS alerts FROM enriched
WHERE tactic IS NOT NULL GROUP BY tactic"""


def distinct_alerts_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct enriched alerts per severity."""
    return A.distinct_alerts_by(enriched_alerts(spark, folder), "severity")


DISTINCT_ALERTS_BY_SEVERITY_SQL = E + """SELECT severity, count(DISTINCT id) AS alerts FROM enriched
WHERE severity IS NOT NULL GROUP BY severity"""


def high_severity_tactic_counts(spark: SparkSession, folder: str, minimum: int = 8) -> DataFrame:
    """Enriched rows per tactic among alerts of severity at least ``minimum``."""
    rows = FL.filter_min_severity(enriched_alerts(spark, folder), minimum)
    return A.count_by_tactic(rows)


HIGH_SEVERITY_TACTIC_COUNTS_SQL = E + """SELECT tactic, count(*) AS count FROM enriched
WHERE tactic IS NOT NULL AND severity >= 8 GROUP BY tactic"""


def lookback_technique_scores(spark: SparkSession, folder: str, days: int = 7, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Technique scores over enriched rows created in the last ``days`` before ``as_of``."""
    rows = FL.filter_lookback(enriched_alerts(spark, folder, created_since=FL.lookback_start(days, as_of)), days, as_of)
    return A.technique_counts_and_alerts(rows, ["technique_id"])


LOOKBACK_TECHNIQUE_SCORES_SQL = E + """SELECT technique_id, count(*) AS count, count(DISTINCT id) AS alerts
FROM enriched
WHERE create_time BETWEEN TIMESTAMPTZ '2026-09-01 00:00:00+00' - INTERVAL 7 DAY
                      AND TIMESTAMPTZ '2026-09-01 00:00:00+00'
GROUP BY technique_id"""


def org_technique_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Technique scores per tenant."""
    return A.technique_counts_and_alerts(enriched_alerts(spark, folder), ["org_key", "technique_id"])


ORG_TECHNIQUE_SCORES_SQL = E + """SELECT org_key, technique_id, count(*) AS count, count(DISTINCT id) AS alerts
FROM enriched GROUP BY org_key, technique_id"""


def device_technique_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: its techniques, their number, distinct alerts and top severity."""
    return A.device_technique_summary(enriched_alerts(spark, folder))


DEVICE_TECHNIQUE_SUMMARY_SQL = E + """SELECT device_name,
       list(DISTINCT technique_id ORDER BY technique_id) AS techniques,
       count(DISTINCT technique_id) AS technique_count,
       count(DISTINCT id) AS alerts,
       max(severity) AS max_severity
FROM enriched WHERE device_name IS NOT NULL GROUP BY device_name"""


def tactic_severity_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows per tactic and severity (the cells of a tactic by severity heat map)."""
    return A.tactic_severity_matrix(enriched_alerts(spark, folder))


TACTIC_SEVERITY_MATRIX_SQL = E + """SELECT tactic, severity, count(*) AS count FROM enriched
WHERE tactic IS NOT NULL GROUP BY tactic, severity ORDER BY tactic, severity NULLS FIRST"""


def technique_score_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Technique scores per calendar week of alert creation, to follow exposure between weekly layers."""
    return A.technique_score_trend(enriched_alerts(spark, folder))


TECHNIQUE_SCORE_TREND_SQL = E + """SELECT date_trunc('week', create_time) AS period, technique_id, count(*) AS count
FROM enriched WHERE create_time IS NOT NULL
GROUP BY date_trunc('week', create_time), technique_id ORDER BY period, technique_id"""


def device_exposure_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct techniques per device and week, to spot endpoints whose exposure is growing."""
    return A.device_exposure_trend(enriched_alerts(spark, folder))


DEVICE_EXPOSURE_TREND_SQL = E + """, weekly AS (
    SELECT device_id, CAST(date_trunc('week', create_time) AS DATE) AS week_start, count(DISTINCT technique_id) AS techniques
    FROM enriched WHERE device_id IS NOT NULL AND create_time IS NOT NULL GROUP BY ALL)
SELECT w.device_id, w.week_start, w.techniques, w.techniques - coalesce(p.techniques, 0) AS change
FROM weekly w LEFT JOIN weekly p ON p.device_id = w.device_id AND p.week_start + 7 = w.week_start"""


def approx_devices_by_technique(spark: SparkSession, folder: str) -> DataFrame:
    """Per technique, an estimate of distinct affected device names."""
    return A.approx_devices_by_technique(enriched_alerts(spark, folder))


def device_incidents(spark: SparkSession, folder: str, gap: timedelta = timedelta(hours=24)) -> DataFrame:
    """Each device's alerts as incidents separated by pauses longer than ``gap``, with their tactics in order."""
    return incidents(current_alerts(spark, folder), enriched_alerts(spark, folder, "ALL"), gap)


DEVICE_INCIDENTS_SQL = R.with_steps(R.CURRENT_ALERTS, R.INDICATOR_ROWS, R.TTP_ROWS, R.TECHNIQUE_ROWS, R.ENRICHED_OF_ALL_TYPES) + """, alert_times AS (
    SELECT id, device_id, severity, coalesce(first_event_time, create_time) AS t FROM current_alerts WHERE device_id IS NOT NULL
), marked AS (
    SELECT *, CAST(coalesce(t - lag(t) OVER (PARTITION BY device_id ORDER BY t, id) > INTERVAL 24 HOURS, true) AS INTEGER) AS opens FROM alert_times
), placed AS (
    SELECT *, sum(opens) OVER (PARTITION BY device_id ORDER BY t, id) AS incident FROM marked
), shown AS (
    SELECT p.device_id, p.incident, e.tactic, min(p.t) AS first_time FROM placed p JOIN enriched e ON e.id = p.id
    WHERE e.tactic IS NOT NULL GROUP BY ALL
), tactic_lists AS (
    SELECT device_id, incident, list(tactic ORDER BY first_time, tactic) AS tactics FROM shown GROUP BY ALL
)
SELECT device_id, min(t) AS started, max(t) AS ended, count(*) AS alerts, max(severity) AS max_severity, coalesce(any_value(tactics), []) AS tactics
FROM placed LEFT JOIN tactic_lists USING (device_id, incident) GROUP BY device_id, incident"""


def technique_sequences(spark: SparkSession, folder: str, window: timedelta = timedelta(hours=24)) -> DataFrame:
    """Which technique follows which on the same device within ``window``, and on how many devices.

    The times of each device's techniques are stored once with ``checkpoint()``,
    as both sides of the pairs and the totals read them.
    """
    shared_folder(spark)
    return sequences(technique_times(enriched_alerts(spark, folder), window).checkpoint(), window)


TECHNIQUE_SEQUENCES_SQL = E + """, seen AS (
    SELECT DISTINCT device_id, technique_id, coalesce(first_event_time, create_time) AS t FROM enriched WHERE device_id IS NOT NULL
), reach AS (
    SELECT technique_id, count(DISTINCT device_id) AS technique_devices FROM seen GROUP BY technique_id
), moves AS (
    SELECT a.technique_id, b.technique_id AS next_technique_id, count(DISTINCT a.device_id) AS devices
    FROM seen a JOIN seen b ON a.device_id = b.device_id AND a.technique_id <> b.technique_id AND b.t > a.t AND b.t <= a.t + INTERVAL 24 HOURS
    GROUP BY ALL
)
SELECT technique_id, next_technique_id, devices, technique_devices, devices / technique_devices AS share
FROM moves JOIN reach USING (technique_id)"""
