"""Tactic counts maintained while alerts stream in, newer versions replacing older ones.

For every micro-batch:

1. the newest version of each of its ids is enriched and counted per tactic;
2. it is compared with what earlier batches stored for these ids, and only
   versions that are new go on;
3. their counts per tactic are stored as this batch's changes;
4. the differences to the older versions' counts are summed per tactic and
   published.

Both writes go to folders of this batch alone and follow only from earlier
batches, so a batch repeated after a stop at any moment counts exactly once.
The published counts are the sums of all differences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacticlens.operators.enrichment import enrich_alerts
from tacticlens.operators.versions import latest_versions
from tacticlens.sources.change_table import compact, newest_rows, read_batches, write_batch
from tacticlens.streaming.source import alert_stream, run_until_caught_up

COUNTS_TYPE = "map<string,bigint>"


def version_contributions(batch: DataFrame, catalog: DataFrame, alert_type: str = "CB_ANALYTICS") -> DataFrame:
    """``(id, last_update_time, tactics)`` for the newest version of each id in ``batch``.

    ``tactics`` maps each tactic to the version's enriched-row count; a
    version that counts nothing has an empty map.
    """
    newest = latest_versions(batch)
    rows = enrich_alerts(newest, catalog, alert_type).where(F.col("tactic").isNotNull())
    per_tactic = rows.groupBy("id", "tactic").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_tactic.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("tactic", "n"))).alias("tactics"))
    return (newest.select("id", "last_update_time").join(per_id, "id", "left")
            .withColumn("tactics", F.coalesce("tactics", F.create_map().cast(COUNTS_TYPE))))


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, catalog: DataFrame, root: str,
                alert_type: str = "CB_ANALYTICS", compact_every: int = 100) -> None:
    """Count one batch of alert rows and publish what it changes."""
    path = os.path.join(root, "contributions")
    if batch_id and batch_id % compact_every == 0:
        compact(spark, path, before=batch_id)
    changed = version_contributions(batch, catalog, alert_type).withColumn("old_tactics", F.lit(None).cast(COUNTS_TYPE))
    stored = read_batches(spark, path, before=batch_id)
    if stored is not None:
        incoming = changed.drop("old_tactics").checkpoint()
        # Only these ids' versions leave the scan of the stored table.
        older = newest_rows(stored.join(incoming.select("id"), "id", "left_semi")).select(
            "id", F.col("last_update_time").alias("_older"), F.col("tactics").alias("old_tactics"))
        changed = (incoming.join(older, "id", "left")
                   .where(F.col("_older").isNull() | (F.col("last_update_time") > F.col("_older"))).drop("_older"))
    changed = changed.checkpoint()
    write_batch(changed.select("id", "last_update_time", "tactics"), path, batch_id)
    added = changed.select(F.explode("tactics").alias("tactic", "n"))
    removed = changed.select(F.explode("old_tactics").alias("tactic", "n")).withColumn("n", -F.col("n"))
    deltas = added.unionByName(removed).groupBy("tactic").agg(F.sum("n").alias("delta")).where("delta != 0")
    write_batch(deltas.coalesce(1), os.path.join(root, "published"), batch_id)


def read_tactic_counts(spark: SparkSession, root: str) -> DataFrame:
    """The published counts: ``(tactic, count)`` for every tactic with a positive count."""
    deltas = read_batches(spark, os.path.join(root, "published"))
    if deltas is None:
        return spark.createDataFrame([], "tactic string, count long")
    counts = deltas.groupBy("tactic").agg(F.sum("delta").cast("long").alias("count"))
    return counts.where(F.col("count") > 0)


def stream_tactic_counts(spark: SparkSession, source: str, catalog: DataFrame, root: str,
                         alert_type: str = "CB_ANALYTICS", max_files_per_trigger: int | None = None,
                         compact_every: int = 100):
    """Process every alert file now in ``source``, publishing each batch's count changes."""

    def process(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, catalog, root, alert_type, compact_every)

    query = (alert_stream(spark, source, max_files_per_trigger).writeStream
             .foreachBatch(process)
             .option("checkpointLocation", os.path.join(root, "_progress"))
             .trigger(availableNow=True)
             .start())
    run_until_caught_up(query)
    return query
