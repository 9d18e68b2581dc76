"""Streaming and incremental jobs over the alert table, returning the tables they keep.

Each job keeps its table and its progress under ``root``.  Called again with
the same ``root``, it reads only alert files that are new since; without one,
it starts anew in a fresh folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tacticlens.plans.common import work_folder
from tacticlens.streaming.enrich import stream_enrichment
from tacticlens.streaming.incremental import enriched_table
from tacticlens.streaming.incremental import incremental_enrichment as run_incremental
from tacticlens.streaming.ingest import ingest_alerts
from tacticlens.streaming.tactic_counts import read_tactic_counts
from tacticlens.streaming.tactic_counts import stream_tactic_counts as run_tactic_counts
from tacticlens.tables import read_techniques, table_path


def stream_alert_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Ingest the alert files as a stream into a table of distinct records."""
    root = root or work_folder(spark, "ingest")
    ingest_alerts(spark, table_path(folder, "alerts"), os.path.join(root, "table"), os.path.join(root, "_progress"))
    return spark.read.parquet(os.path.join(root, "table"))


def stream_enrich_alerts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Enrich each distinct alert record of the stream once, into an append-only table."""
    root = root or work_folder(spark, "stream_enrich")
    stream_enrichment(spark, table_path(folder, "alerts"), read_techniques(spark, folder),
                      os.path.join(root, "table"), os.path.join(root, "_progress"))
    return spark.read.parquet(os.path.join(root, "table"))


def stream_tactic_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Tactic counts kept current while the alert stream is processed."""
    root = root or work_folder(spark, "tactic_counts")
    run_tactic_counts(spark, table_path(folder, "alerts"), read_techniques(spark, folder), root)
    return read_tactic_counts(spark, root)


def incremental_enrichment(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bring a stored enriched table up to date with the alert files, re-enriching changed alerts only."""
    root = root or work_folder(spark, "incremental")
    run_incremental(spark, table_path(folder, "alerts"), read_techniques(spark, folder), root)
    return enriched_table(spark, root)
