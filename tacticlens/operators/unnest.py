"""Unnesting: indicators, TTP tags, catalog tactics and report tags.

Each explode keeps the element position, so every output row is named by
its parent's key plus the positions; no global row counter is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacticlens.functions.extract import technique_from_ttp
from tacticlens.operators.filters import flatten_structs


def flatten_indicators(alerts: DataFrame) -> DataFrame:
    """One row per threat indicator; an alert with a null or empty list drops.

    The indicator fields become ``threat_indicators_process_name``,
    ``threat_indicators_sha256`` and ``threat_indicators_ttps``; further nested
    records are flattened the same way.
    """
    others = [F.col(f"`{c}`") for c in alerts.columns if c != "threat_indicators"]
    return flatten_structs(alerts.select(*others, F.posexplode("threat_indicators").alias("indicator_pos", "threat_indicators")))


def explode_ttps(indicators: DataFrame) -> DataFrame:
    """One row per TTP tag; a null or empty tag list keeps one null row."""
    others = [F.col(f"`{c}`") for c in indicators.columns if c != "threat_indicators_ttps"]
    return indicators.select(
        *others, F.posexplode_outer("threat_indicators_ttps").alias("ttp_pos", "threat_indicators_ttps"))


def with_mitre_technique(ttps: DataFrame) -> DataFrame:
    return ttps.withColumn("mitre_technique", technique_from_ttp("threat_indicators_ttps"))


def explode_tactics(catalog: DataFrame) -> DataFrame:
    """One row per technique and tactic; a missing or empty list keeps one null row."""
    others = [F.col(f"`{c}`") for c in catalog.columns if c != "tactic"]
    return catalog.select(*others, F.posexplode_outer("tactic").alias("tactic_pos", "tactic"))


def explode_report_tags(reports: DataFrame, keep_array: bool = True) -> DataFrame:
    """One row per report tag as ``ex_tags`` with its ``tag_pos``.

    A null or empty list keeps one null row.  With ``keep_array`` the whole
    ``report_tags`` list repeats beside each tag.
    """
    others = [F.col(f"`{c}`") for c in reports.columns if keep_array or c != "report_tags"]
    return reports.select(*others, F.posexplode_outer("report_tags").alias("tag_pos", "ex_tags"))
