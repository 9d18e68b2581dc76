"""Joins: alert enrichment against the catalog and watchlist report joins.

Spark chooses each join from measured sizes: it broadcasts a dimension (the
technique catalog, the current reports) below its size threshold and shuffles
both sides beyond it, where adaptive execution splits skewed keys (a few very
common reports carry a large share of watchlist alerts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacticlens.schemas import ENRICHED_COLUMNS, REPORT_COLUMNS


def enrich(ttps: DataFrame, techniques: DataFrame) -> DataFrame:
    """Inner join of TTP rows to technique rows on ``mitre_technique = technique_id``.

    Untagged rows and unknown ids drop out; a technique with n tactics gives
    n rows.  Null keys never match.
    """
    joined = ttps.join(techniques, ttps["mitre_technique"] == techniques["technique_id"], "inner")
    return joined.select(*[F.col(f"`{c}`") for c in ENRICHED_COLUMNS])


def join_reports(alerts: DataFrame, reports: DataFrame) -> DataFrame:
    """Each alert with the report its ``report_id`` names (inner; exact text)."""
    dim = reports.select(*REPORT_COLUMNS)
    joined = alerts.join(dim, "report_id", "inner")
    report_only = [c for c in REPORT_COLUMNS if c != "report_id"]
    return joined.select(*[F.col(f"`{c}`") for c in alerts.columns], *report_only)


def distinct_report_ids(alerts: DataFrame) -> DataFrame:
    """The distinct non-null ``report_id`` values."""
    return alerts.select("report_id").where(F.col("report_id").isNotNull()).distinct()


def referenced_reports(reports: DataFrame, alerts: DataFrame) -> DataFrame:
    """Reports named by at least one alert, once each (a semi-join)."""
    return reports.join(distinct_report_ids(alerts), "report_id", "left_semi")


def unresolved_reports(alerts: DataFrame, reports: DataFrame) -> DataFrame:
    """Report ids named by alerts that no valid report carries (an anti-join)."""
    return distinct_report_ids(alerts).join(reports.select("report_id"), "report_id", "left_anti")
