"""Row filters and column projections."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tacticlens.schemas import LAYER_COLUMNS

ALL_TYPES = "ALL"


def filter_alert_type(alerts: DataFrame, alert_type: str = "CB_ANALYTICS") -> DataFrame:
    """Alerts of one type (exact text); ``ALL`` keeps every alert."""
    if alert_type == ALL_TYPES:
        return alerts
    return alerts.where(F.col("type") == F.lit(alert_type))


def filter_min_severity(df: DataFrame, minimum: int = 1) -> DataFrame:
    """Rows with ``severity >= minimum``; a null severity never passes."""
    return df.where(F.col("severity") >= F.lit(minimum))


def as_utc(ts) -> datetime:
    """A timezone-aware UTC datetime from a datetime or ISO 8601 text.

    Naive values are taken as UTC.
    """
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def lookback_start(days: int, as_of) -> datetime:
    return as_utc(as_of) - timedelta(days=days)


def lookback_condition(days: int, as_of, column: str = "create_time"):
    return F.col(column).between(F.lit(lookback_start(days, as_of)), F.lit(as_utc(as_of)))


def filter_lookback(df: DataFrame, days: int = 7, as_of=None, column: str = "create_time") -> DataFrame:
    """Rows created in the ``days`` 24-hour spans up to ``as_of``, both ends included.

    ``as_of`` defaults to the current time; callers that need repeatable
    results pin it.
    """
    if as_of is None:
        as_of = datetime.now(timezone.utc)
    return df.where(lookback_condition(days, as_of, column))


def drop_revoked(catalog: DataFrame) -> DataFrame:
    """Live techniques: ``revoked`` false or null."""
    return catalog.where(~F.coalesce(F.col("revoked"), F.lit(False)))


def drop_subtechniques(catalog: DataFrame) -> DataFrame:
    """Top-level techniques: the flag must be false; true and null drop."""
    return catalog.where(F.col("x_mitre_is_subtechnique") == F.lit(False))


def filter_technique(enriched: DataFrame, name: str = "Account Manipulation") -> DataFrame:
    """Rows of one technique display name (exact, case-sensitive)."""
    return enriched.where(F.col("technique") == F.lit(name))


def drop_unmatched_tags(tags: DataFrame, column: str = "technique_id") -> DataFrame:
    return tags.where(F.col(column).isNotNull())


def project_catalog(catalog: DataFrame) -> DataFrame:
    """The catalog columns the enrichment uses."""
    return catalog.select("technique_id", "matrix", "tactic", "technique")


def project_layer_columns(enriched: DataFrame) -> DataFrame:
    """The enriched columns the layer documents use, with the row key."""
    return enriched.select(*LAYER_COLUMNS)


def sort_columns(df: DataFrame) -> DataFrame:
    """Columns in ascending code-point order of their names."""
    return df.select(*[F.col(f"`{c}`") for c in sorted(df.columns)])


def flatten_structs(df: DataFrame, prefix: str = "", sep: str = "_") -> DataFrame:
    """Nested struct fields become top-level columns ``prefix + a + sep + b``.

    Lists are left intact.  The result is one projection, so Catalyst still
    prunes unused nested fields.
    """
    columns = []

    def walk(path: list[str], dtype: T.DataType):
        if isinstance(dtype, T.StructType):
            for field in dtype.fields:
                walk(path + [field.name], field.dataType)
        else:
            ref = F.col(".".join(f"`{p}`" for p in path))
            columns.append(ref.alias(prefix + sep.join(path)))

    for field in df.schema.fields:
        walk([field.name], field.dataType)
    return df.select(*columns)
