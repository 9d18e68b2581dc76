"""Jobs over the technique catalog snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacticlens.operators import filters as FL
from tacticlens.operators.enrichment import technique_dimension
from tacticlens.operators.unnest import explode_tactics as explode
from tacticlens.plans import reference_sql as R
from tacticlens.tables import read_techniques


def drop_revoked_techniques(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows whose ``revoked`` is not true."""
    return FL.drop_revoked(read_techniques(spark, folder))


DROP_REVOKED_TECHNIQUES_SQL = "SELECT * FROM techniques WHERE NOT coalesce(revoked, false)"


def drop_subtechniques(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows flagged as top-level (flag false; true and null drop)."""
    return FL.drop_subtechniques(read_techniques(spark, folder))


DROP_SUBTECHNIQUES_SQL = "SELECT * FROM techniques WHERE x_mitre_is_subtechnique = false"


def project_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog narrowed to the four columns the enrichment uses."""
    return FL.project_catalog(read_techniques(spark, folder))


PROJECT_CATALOG_SQL = "SELECT technique_id, matrix, tactic, technique FROM techniques"


def explode_tactics(spark: SparkSession, folder: str) -> DataFrame:
    """One row per technique and tactic of every catalog row."""
    catalog = read_techniques(spark, folder).select(
        "technique_id", "technique", "matrix", "x_mitre_is_subtechnique", "revoked", "tactic")
    return explode(catalog)


EXPLODE_TACTICS_SQL = """SELECT technique_id, technique, matrix, x_mitre_is_subtechnique, revoked,
       CAST(_k - 1 AS INTEGER) AS tactic_pos, tactic[_k] AS tactic
FROM (SELECT *, unnest(CASE WHEN coalesce(len(tactic), 0) = 0 THEN [NULL::BIGINT]
                            ELSE generate_series(1, len(tactic)) END) AS _k FROM techniques)"""


def load_technique_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The technique dimension: live top-level techniques, one row per tactic."""
    return technique_dimension(read_techniques(spark, folder))


LOAD_TECHNIQUE_CATALOG_SQL = R.with_steps(R.TECHNIQUE_ROWS) + "SELECT * FROM technique_rows"
