"""Technique ids named by the tags of threat reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacticlens.functions.extract import technique_from_tag
from tacticlens.operators.filters import drop_unmatched_tags
from tacticlens.operators.joins import referenced_reports


def tag_techniques(reports: DataFrame) -> DataFrame:
    """``(report_id, tag_pos, tag, technique_id)`` for each tag that names a technique."""
    tags = reports.select("report_id", F.posexplode("report_tags").alias("tag_pos", "tag"))
    return drop_unmatched_tags(tags.withColumn("technique_id", technique_from_tag("tag")))


def report_techniques(reports: DataFrame) -> DataFrame:
    """Distinct ``(report_id, technique_id)`` named by each report's tags."""
    return tag_techniques(reports).select("report_id", "technique_id").distinct()


def distinct_tag_techniques(reports: DataFrame) -> DataFrame:
    """The distinct technique ids named in the reports' tags (not checked against the catalog)."""
    return tag_techniques(reports).select("technique_id").distinct()


def report_tag_techniques(alerts: DataFrame, reports: DataFrame) -> DataFrame:
    """Distinct technique ids named by the tags of the reports the alerts point to."""
    return distinct_tag_techniques(referenced_reports(reports, alerts))


def report_activity(alerts: DataFrame, reports: DataFrame) -> DataFrame:
    """Per report that alerts name and that has a valid answer: its reach on the fleet.

    ``(report_id, report_title, alerts, devices, tenants, newest_alert)``:
    alerts (``alerts`` holds each id once), distinct device names and tenants
    pointing to the report and their latest ``create_time``; most alerts first.  Alerts are aggregated
    per report id before the join, so the join sees one row per report and
    a report named by a large share of alerts costs one row per map task.
    """
    per_report = (alerts.where(F.col("report_id").isNotNull())
                  .groupBy("report_id")
                  .agg(F.count("id").alias("alerts"),
                       F.count_distinct("device_name").alias("devices"),
                       F.count_distinct("org_key").alias("tenants"),
                       F.max("create_time").alias("newest_alert")))
    titles = reports.select("report_id", "report_title")
    return (per_report.join(titles, "report_id", "inner")
            .select("report_id", "report_title", "alerts", "devices", "tenants", "newest_alert")
            .orderBy(F.col("alerts").desc(), F.col("report_id").asc()))
