"""Current versions of re-exported alerts.

Exports overlap and changed alerts are exported again, so one alert id
appears several times: exact repeats and newer versions with a later
``last_update_time``.  ``(id, last_update_time)`` names one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str = "id", version: str = "last_update_time") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Exact repeats collapse to one row.  Spark plans ``row_number() == 1`` as
    a window group limit, which already keeps one row per key inside each
    map task before the shuffle on ``key``; ids are high-cardinality, so the
    shuffle is even.
    """
    order = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("_version_rank", F.row_number().over(order)).where(
        F.col("_version_rank") == 1).drop("_version_rank")


def distinct_records(df: DataFrame, keys=("id", "last_update_time")) -> DataFrame:
    """Each record once; rows equal in ``keys`` are copies."""
    return df.dropDuplicates(list(keys))
