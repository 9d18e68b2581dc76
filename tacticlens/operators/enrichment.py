"""The enriched table: alert x indicator x TTP tag x tactic.

Every analytics count is a count of these rows, so one alert whose
technique serves three tactics counts three times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacticlens.operators.filters import drop_revoked, drop_subtechniques, filter_alert_type
from tacticlens.operators.joins import enrich
from tacticlens.operators.unnest import explode_tactics, explode_ttps, flatten_indicators, with_mitre_technique


def technique_dimension(catalog: DataFrame) -> DataFrame:
    """Live top-level techniques, one row per technique and tactic."""
    live = drop_subtechniques(drop_revoked(catalog))
    return explode_tactics(live.select("technique_id", "technique", "matrix", "tactic"))


def ttp_rows(alerts: DataFrame) -> DataFrame:
    """One row per TTP tag of each indicator, with ``mitre_technique``."""
    return with_mitre_technique(explode_ttps(flatten_indicators(alerts)))


def enrich_alerts(current_alerts: DataFrame, catalog: DataFrame, alert_type: str = "CB_ANALYTICS") -> DataFrame:
    """Enriched rows of current alerts of one type (``ALL`` for every type).

    The type filter and the column selection run before both explodes, and
    the catalog side is broadcast, so scan, explodes, extraction and join
    form one pipelined stage after the version shuffle.
    """
    ttps = ttp_rows(filter_alert_type(current_alerts, alert_type))
    return enrich(ttps.where(F.col("mitre_technique").isNotNull()), technique_dimension(catalog))
