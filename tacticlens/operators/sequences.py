"""Which technique follows which on the same device."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def technique_times(enriched: DataFrame, window: timedelta) -> DataFrame:
    """First and last time of each technique on each device, per slice of time as long as ``window``.

    A row's time is ``first_event_time``, or ``create_time`` without one; rows
    without a device id are left out.
    """
    time = F.unix_micros(F.coalesce("first_event_time", "create_time"))
    return (enriched.where("device_id is not null").select("device_id", "technique_id", time.alias("time"))
            .groupBy("device_id", "technique_id", F.floor(F.col("time") / (window // timedelta(microseconds=1))).alias("slice"))
            .agg(F.min("time").alias("first"), F.max("time").alias("last")))


def technique_sequences(times: DataFrame, window: timedelta) -> DataFrame:
    """Ordered pairs of techniques, with the devices that move from one to the other within ``window``.

    ``times`` come from ``technique_times`` with the same window.  Two rows at
    most a window apart lie in the same slice or in neighbouring ones.  Within
    a slice a device moves from A to B if the last B comes after the first A;
    from one slice to the next, if the first B is near enough to the last A.  So first and last
    times decide every case, and no two alerts are ever paired.
    """
    width = window // timedelta(microseconds=1)
    earlier = times.select("device_id", "technique_id", "first", "last", F.col("slice").alias("own_slice"),
                           F.explode(F.array("slice", F.col("slice") + 1)).alias("slice"))
    later = times.select("device_id", F.col("technique_id").alias("next_technique_id"), "slice",
                         F.col("first").alias("next_first"), F.col("last").alias("next_last"))
    follows = (F.when(F.col("own_slice") == F.col("slice"), F.col("next_last") > F.col("first"))
               .otherwise(F.col("next_first") - F.col("last") <= width))
    moves = (earlier.join(later, ["device_id", "slice"]).where(follows & (F.col("technique_id") != F.col("next_technique_id")))
             .groupBy("technique_id", "next_technique_id").agg(F.count_distinct("device_id").alias("devices")))
    reach = times.groupBy("technique_id").agg(F.count_distinct("device_id").alias("technique_devices"))
    return (moves.join(reach, "technique_id")
            .select("technique_id", "next_technique_id", "devices", "technique_devices",
                    (F.col("devices") / F.col("technique_devices")).alias("share")))
