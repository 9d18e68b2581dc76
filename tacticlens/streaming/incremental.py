"""Incremental enrichment: keep a stored enriched table current as alert files arrive.

Runs as an ``availableNow`` stream over the alert files, so each run reads
only files it has not seen (the file source keeps that list in its
checkpoint) and then stops.  Each micro-batch enriches the newest version of
its own alerts and adds their rows, with one marker row per version so that
a version without enriched rows still replaces an older one.  Nothing stored
is read or rewritten; readers keep each alert's newest version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacticlens.operators.enrichment import enrich_alerts
from tacticlens.operators.versions import latest_versions
from tacticlens.schemas import ALERT_COLUMNS, ENRICHED_COLUMNS
from tacticlens.sources.change_table import compact, newest_rows, read_batches, write_batch
from tacticlens.streaming.source import alert_stream, run_until_caught_up


def enriched_table(spark: SparkSession, root: str) -> DataFrame:
    """The enriched rows of each alert's newest version."""
    return newest_rows(read_batches(spark, os.path.join(root, "enriched"))).where("not marker").select(*ENRICHED_COLUMNS)


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, catalog: DataFrame, root: str,
                alert_type: str = "CB_ANALYTICS", compact_every: int = 100) -> None:
    """Bring the stored table under ``root`` up to date with one batch of alert rows."""
    path = os.path.join(root, "enriched")
    if batch_id and batch_id % compact_every == 0:
        compact(spark, path, before=batch_id)
    newest = latest_versions(batch.select(*ALERT_COLUMNS))
    rows = enrich_alerts(newest, catalog, alert_type).withColumn("marker", F.lit(False))
    markers = newest.select("id", "last_update_time", F.lit(True).alias("marker"))
    write_batch(rows.unionByName(markers, allowMissingColumns=True), path, batch_id)


def incremental_enrichment(spark: SparkSession, source: str, catalog: DataFrame, root: str,
                           alert_type: str = "CB_ANALYTICS", max_files_per_trigger: int | None = None,
                           compact_every: int = 100):
    """One run: process alert files new since the last run, then stop."""

    def process(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, catalog, root, alert_type, compact_every)

    query = (alert_stream(spark, source, max_files_per_trigger).writeStream
             .foreachBatch(process)
             .option("checkpointLocation", os.path.join(root, "_progress"))
             .trigger(availableNow=True)
             .start())
    run_until_caught_up(query)
    return query
