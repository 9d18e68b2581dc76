"""Streaming enrichment: every distinct alert record enriched once as it arrives.

Each version of an alert keeps its own enriched rows (the key includes
``last_update_time``).  The catalog is a static dimension joined to the
stream; Spark broadcasts it while it is below its size threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacticlens.operators.enrichment import enrich_alerts
from tacticlens.streaming.ingest import distinct_alert_records
from tacticlens.streaming.source import alert_stream, run_until_caught_up


def enrich_alert_stream(stream: DataFrame, catalog: DataFrame, alert_type: str = "CB_ANALYTICS") -> DataFrame:
    return enrich_alerts(distinct_alert_records(stream), catalog, alert_type)


def stream_enrichment(spark: SparkSession, source: str, catalog: DataFrame, table: str, checkpoint: str,
                      max_files_per_trigger: int | None = None):
    """Append the enriched rows of each new record to ``table``, exactly once."""
    rows = enrich_alert_stream(alert_stream(spark, source, max_files_per_trigger), catalog)
    query = (rows.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint)
             .outputMode("append")
             .trigger(availableNow=True)
             .start(table))
    run_until_caught_up(query)
    return query
