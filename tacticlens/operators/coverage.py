"""Which catalog techniques are seen, watched for, or not covered at all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacticlens.operators.enrichment import technique_dimension
from tacticlens.operators.watchlist import report_techniques


def technique_coverage(catalog: DataFrame, enriched: DataFrame, alerts: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per live top-level technique, seen or not.

    ``enriched`` and ``alerts`` hold the rows of the period of interest.
    Counts distinct analytics alerts that show the technique, distinct alerts
    whose report names it, and all reports that name it; ``status`` is seen,
    watched (only reports name it) or gap.
    """
    named = report_techniques(reports)
    watched = alerts.select("id", "report_id").join(named, "report_id")
    techniques = technique_dimension(catalog).select("technique_id", "technique").distinct()
    counts = {
        "analytics_alerts": enriched.groupBy("technique_id").agg(F.count_distinct("id").alias("analytics_alerts")),
        # Each alert names one report, and each report a technique once.
        "watchlist_alerts": watched.groupBy("technique_id").agg(F.count("*").alias("watchlist_alerts")),
        "reports": named.groupBy("technique_id").agg(F.count("*").alias("reports")),
    }
    for found in counts.values():
        techniques = techniques.join(found, "technique_id", "left")
    status = (F.when((F.col("analytics_alerts") > 0) | (F.col("watchlist_alerts") > 0), "seen")
              .when(F.col("reports") > 0, "watched").otherwise("gap"))
    return techniques.fillna(0, list(counts)).withColumn("status", status)
