"""Exact row numbers over tables and groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, path: str, group: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """Write ``rows`` to the new folder ``path``, and return them with their 0-based place in their group.

    The rows are cut into ranges by group and ``order``; every task sorts and
    counts one range, and adds the rows that earlier ranges hold of the same
    group.  So a group of any size is numbered by many tasks.  Each row's place
    in its range is stored with it: ranges cut anew, after a lost executor
    say, could differ.  Null group values form a group of their own.  Rows that
    tie in ``order`` get consecutive numbers in any order.
    """
    keys = [F.col(c).asc_nulls_first() for c in group] + order
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id())
    placed.write.parquet(path)
    # The id's upper bits name the range.
    placed = rows.sparkSession.read.schema(placed.schema).parquet(path).withColumn("_range", F.shiftright("_place", 33))
    ranges = placed.groupBy(*group, "_range").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranges.select(*(F.col(c).alias(f"_group_{i}") for i, c in enumerate(group)), F.col("_range").alias("_of_range"),
                           (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = F.col("_range") == F.col("_of_range")
    for i, c in enumerate(group):
        same &= F.col(c).eqNullSafe(F.col(f"_group_{i}"))
    return placed.join(shifts, same).select(*rows.columns, (F.col("_place") + F.col("_shift")).alias(name))
