"""Exactly-once ingestion of alert records into an append-only table.

Each record ``(id, last_update_time)`` is appended once.  Repeats may arrive
days apart, so no watermark may expire the deduplication state: the state
keeps every record key (use the RocksDB state store provider on a cluster;
it spills to local disk and checkpoints to the shared folder).  The file
sink commits each micro-batch in its own log, so a restarted query neither
loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacticlens.streaming.source import alert_stream, run_until_caught_up

RECORD_KEY = ["id", "last_update_time"]


def distinct_alert_records(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(RECORD_KEY)


def ingest_alerts(spark: SparkSession, source: str, table: str, checkpoint: str,
                  max_files_per_trigger: int | None = None):
    """Run the ingestion over every file now in ``source`` and stop (``availableNow``)."""
    records = distinct_alert_records(alert_stream(spark, source, max_files_per_trigger))
    query = (records.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint)
             .outputMode("append")
             .trigger(availableNow=True)
             .start(table))
    run_until_caught_up(query)
    return query
