"""A history of what state each alert was in, and when.

The history is stored as the alerts' distinct records, reduced to their state
and kept in batches that are never rewritten.  The periods follow from the
records when the history is read.  So a late record may lengthen, split or join
periods that were read before, and batches may arrive in any order, overlap or
be added again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tacticlens.operators.versions import distinct_records
from tacticlens.sources.change_table import read_batches, write_batch

STATE = ["workflow_state", "severity", "sensor_action"]


def state_periods(records: DataFrame) -> DataFrame:
    """``(id, valid_from, valid_to, workflow_state, severity, sensor_action, versions)``.

    Neighbouring records of an alert with equal state (null equals null) are
    one period; the last one has no end.  ``versions`` counts its records.
    """
    order = Window.partitionBy("id").orderBy("last_update_time")
    every = Window.partitionBy("id")
    state = F.struct(*STATE)
    number = F.row_number().over(order)
    marked = (distinct_records(records.select("id", "last_update_time", *STATE))
              .withColumns({"_at": number, "_all": F.count("*").over(every), "_before": F.lag(state).over(order)})
              .where((F.col("_at") == 1) | ~state.eqNullSafe(F.col("_before"))))
    following = F.coalesce(F.lead("_at").over(order), F.col("_all") + 1)
    return marked.select("id", F.col("last_update_time").alias("valid_from"), F.lead("last_update_time").over(order).alias("valid_to"),
                         *STATE, (following - F.col("_at")).cast("long").alias("versions"))


def add_to_history(batch: DataFrame, path: str, number: int | None = None) -> None:
    """Add alert records to the history; records that it holds already change nothing.

    ``number`` names the batch (by default the time in nanoseconds); adding
    the same number again replaces what the earlier attempt left.
    """
    write_batch(distinct_records(batch.select("id", "last_update_time", *STATE)), path, time.time_ns() if number is None else number)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The periods of all alerts, from every batch stored so far."""
    return state_periods(read_batches(spark, path))
