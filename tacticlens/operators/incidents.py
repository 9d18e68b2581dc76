"""Incidents: a device's alerts with no long pause between them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def device_incidents(alerts: DataFrame, enriched: DataFrame, gap: timedelta = timedelta(hours=24)) -> DataFrame:
    """Group each device's alerts into incidents; a pause longer than ``gap`` starts a new one.

    ``alerts`` are current alerts, ``enriched`` their rows with tactics.  An
    alert's time is ``first_event_time``, or ``create_time`` without one; alerts
    without a device id are left out.  Returns device_id, started, ended,
    alerts, max_severity and tactics, in the order they first showed.

    Time is cut into slices as long as ``gap``.  All alerts of a device in one
    slice belong together, so map tasks already reduce them to one summary,
    and only the summaries are lined up: a device with a large share of all
    alerts costs no task more than the number of slices.
    """
    width = gap // timedelta(microseconds=1)
    time = F.coalesce("first_event_time", "create_time")
    columns = ["device_id", time.alias("time")]
    rows = (alerts.select(*columns, F.lit(1).alias("n"), "severity", F.lit(None).cast("string").alias("tactic"))
            .unionByName(enriched.where("tactic is not null").select(*columns, F.lit(0).alias("n"), F.lit(None).cast("int").alias("severity"), "tactic"))
            .where("device_id is not null"))
    measures = [F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("alerts").alias("alerts"),
                F.max("max_severity").alias("max_severity")]
    slices = (rows.groupBy("device_id", F.floor(F.unix_micros("time") / width).alias("slice"), "tactic")
              .agg(F.min("time").alias("started"), F.max("time").alias("ended"), F.sum("n").alias("alerts"), F.max("severity").alias("max_severity"))
              .groupBy("device_id", "slice")
              .agg(*measures, F.collect_list(F.when(F.col("tactic").isNotNull(), F.struct("started", "tactic"))).alias("seen")))
    order = Window.partitionBy("device_id").orderBy("slice")
    pause = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(order))
    seen = F.array_sort(F.flatten(F.collect_list("seen")))["tactic"]
    opens = F.when(F.coalesce(F.col("pause") > width, F.lit(True)), F.col("slice"))
    return (slices.withColumn("pause", pause).withColumn("incident", F.last(opens, ignorenulls=True).over(order))
            .groupBy("device_id", "incident").agg(*measures, F.array_distinct(seen).alias("tactics")).drop("incident"))
