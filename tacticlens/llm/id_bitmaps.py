"""Tell rows that may have one of many ids from those that surely have not, without moving them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that Spark keeps in one bitmap, and how many bitmaps are sent to the tasks at most (32 MB).
BITMAP_BITS = 32_768
MOST_BITMAPS = 8192
BITS_PER_ID = 16


def with_possible(rows: DataFrame, ids: DataFrame, key: str, name: str) -> DataFrame:
    """Add the boolean ``name``: false only where no row of ``ids`` has this row's ``key``.

    About one in 16 of the other rows is marked too, more when ``ids`` has over
    16 million rows, so an exact join has to follow.  It then shuffles the marked
    rows alone.  A null key is never marked.
    """
    bitmaps = min(MOST_BITMAPS, ids.count() * BITS_PER_ID // BITMAP_BITS + 1)
    place = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(bitmaps * BITMAP_BITS))
    group, bit = F.floor(place / BITMAP_BITS), F.pmod(place, F.lit(BITMAP_BITS))
    bits = (ids.where(F.col(key).isNotNull()).groupBy(group.alias("_group"))
            .agg(F.bitmap_construct_agg(bit).alias("_bits")))
    return (rows.join(F.broadcast(bits), F.col(key).isNotNull() & (group == F.col("_group")), "left")
            .withColumn(name, F.coalesce(_bit(F.col("_bits"), bit), F.lit(False))).drop("_group", "_bits"))


def _bit(bits: Column, at: Column) -> Column:
    """Whether a bitmap has the bit ``at`` set."""
    byte = F.conv(F.hex(F.substring(bits, F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, F.pmod(at, F.lit(8)).cast("int")) == 1
