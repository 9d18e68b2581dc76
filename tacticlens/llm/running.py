"""Running totals over groups of any size, without holding a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: list[str], order: str, value: str, before: str, slice_bits: int = 12) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the group's rows that come earlier.

    ``order`` is a column of 64-bit hashes.  Its leading ``slice_bits`` bits cut
    each group into slices of about equal size; the slices' totals are summed
    first, so a window only ever sorts one slice of one group.
    """
    sliced = rows.withColumn("_slice", F.shiftright(F.col(order), 64 - slice_bits))
    earlier = W.partitionBy(*group).orderBy("_slice").rowsBetween(W.unboundedPreceding, -1)
    totals = (sliced.groupBy(*group, "_slice").agg(F.sum(value).alias("_total"))
              .withColumn("_earlier", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total"))
    inside = W.partitionBy(*group, "_slice").orderBy(order).rowsBetween(W.unboundedPreceding, -1)
    return (sliced.join(totals, [*group, "_slice"])
            .withColumn(before, F.col("_earlier") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_slice", "_earlier"))
