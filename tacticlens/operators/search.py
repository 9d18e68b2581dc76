"""The alert search over a table of current alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tacticlens.operators import filters as FL
from tacticlens.operators.aggregates import collapse_alert_groups
from tacticlens.operators.topk import page_alerts

ALERT_SEARCH_ROWS = 9999


def search_alerts(alerts: DataFrame, alert_type: str = "CB_ANALYTICS", minimum: int = 1, days: int = 7,
                  as_of=None, group_by=None, rows: int | None = ALERT_SEARCH_ROWS, start: int = 0) -> DataFrame:
    """Alerts of one type, at or above a severity, created in the lookback window, one page.

    ``group_by`` keeps one alert (the newest) per group of equal key values
    before paging.  The page is a bounded top-k, never a global sort;
    ``rows=None`` returns every match.
    """
    found = FL.filter_lookback(FL.filter_min_severity(FL.filter_alert_type(alerts, alert_type), minimum),
                               days, as_of)
    if group_by:
        found = collapse_alert_groups(found, list(group_by), with_size=False)
    return page_alerts(found, rows=rows, start=start)
