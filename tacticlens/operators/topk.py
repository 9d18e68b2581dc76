"""Top-k rankings, pages and previews.

``orderBy(..).limit(n)`` is planned as ``TakeOrderedAndProject``: each task
keeps its own top n and only those rows meet in the final task, so no
global sort happens.  The rank is numbered over the (at most n) kept rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tacticlens.operators.filters import filter_min_severity, filter_technique


def enriched_order() -> list[Column]:
    """Severity descending (nulls last), then the row key ascending (nulls first)."""
    return [
        F.col("severity").desc_nulls_last(),
        F.col("id").asc_nulls_first(),
        F.col("indicator_pos").asc_nulls_first(),
        F.col("ttp_pos").asc_nulls_first(),
        F.col("tactic_pos").asc_nulls_first(),
    ]


def newest_first_order() -> list[Column]:
    """Latest first event first (nulls last), then id ascending."""
    return [F.col("first_event_time").desc_nulls_last(), F.col("id").asc_nulls_first()]


def top_rows(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1 in ``rank_col``."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_by_severity(enriched: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` enriched rows of highest severity, row key breaking ties."""
    return top_rows(enriched, enriched_order(), n)


def top_high_severity(enriched: DataFrame, minimum: int = 8, n: int = 5) -> DataFrame:
    """The ``n`` highest-severity enriched rows among those at or above ``minimum``."""
    return top_by_severity(filter_min_severity(enriched, minimum), n)


def top_for_technique(enriched: DataFrame, name: str = "Account Manipulation", n: int = 5) -> DataFrame:
    """The ``n`` highest-severity enriched rows of one technique, matched by display name."""
    return top_by_severity(filter_technique(enriched, name), n)


def preview(df: DataFrame, order_by: list[Column], n: int = 5) -> DataFrame:
    return top_rows(df, order_by, n)


def page_alerts(alerts: DataFrame, rows: int | None = 9999, start: int = 0) -> DataFrame:
    """Rows ``start .. start + rows`` of the newest-first order, with ``position``.

    ``position`` is the 0-based place in the full order.  ``rows=None`` asks for
    all alerts: they come unordered and with a null position, so no task has
    to number them all.
    """
    if rows is None:
        if start:
            raise ValueError("a start needs a number of rows")
        return alerts.withColumn("position", F.lit(None).cast("bigint"))
    ordered = alerts.orderBy(*newest_first_order())
    page = ordered.offset(start).limit(rows) if start else ordered.limit(rows)
    number = F.row_number().over(Window.orderBy(*newest_first_order()))
    return page.withColumn("position", (number - 1 + F.lit(start)).cast("bigint"))
