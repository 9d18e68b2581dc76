"""Daily sketches of the devices that each technique reached.

A sketch has a bounded size and sketches can be merged, so the number of
distinct devices over any span of days follows from the stored days alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Registers of a sketch, as a power of two: 0.8 % standard error in at most 16 KB.
SKETCH_BITS = 14


def write_daily_sketches(enriched: DataFrame, path: str) -> None:
    """Store one sketch of ``device_id`` per technique and day (UTC) of creation, in a folder per day.

    Days that ``enriched`` holds replace what is stored of them; other days stay.
    """
    day = F.to_utc_timestamp("create_time", F.current_timezone()).cast("date")
    (enriched.groupBy("technique_id", day.alias("day")).agg(F.hll_sketch_agg("device_id", SKETCH_BITS).alias("devices"))
     .write.partitionBy("day").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path))


def read_daily_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("technique_id string, devices binary, day date").parquet(path)


def devices_between(sketches: DataFrame, first_day, last_day) -> DataFrame:
    """``(technique_id, devices_estimate)``: distinct devices per technique over a span of days, both ends included."""
    return (sketches.where(F.col("day").between(F.lit(first_day), F.lit(last_day))).groupBy("technique_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("devices")).cast("double").alias("devices_estimate")))


def rolling_devices(sketches: DataFrame, days: int = 30) -> DataFrame:
    """``(technique_id, day, devices_estimate)``: distinct devices in the ``days`` calendar days up to each stored day."""
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    span = Window.partitionBy("technique_id").orderBy(number).rangeBetween(1 - days, 0)
    return sketches.select("technique_id", "day", F.hll_sketch_estimate(F.hll_union_agg("devices").over(span)).cast("double").alias("devices_estimate"))
