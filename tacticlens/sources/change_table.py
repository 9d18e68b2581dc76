"""Tables kept as batches of changes that are never rewritten.

Each batch of rows lies in a folder of its own, ``changes/batch=<number>``,
which only a repeat of that batch overwrites.  A run stopped at any moment can
thus damage nothing but its own batch, and running it again mends that.  Rows
have an ``id`` and a ``last_update_time``; readers keep the newest version of
each id.

``compact`` writes those newest rows to a new folder and notes it as finished
once it is complete.  Readers then start from it and skip the older batches,
whose folders stay until somebody removes them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tacticlens.tables import no_table_yet


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if not no_table_yet(error):
            raise
        return None


def write_batch(rows: DataFrame, root: str, batch: int) -> None:
    """Store ``rows`` as batch number ``batch``; storing a batch again replaces it."""
    rows.write.mode("overwrite").parquet(os.path.join(root, "changes", f"batch={batch}"))


def compacted_upto(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The number of the last batch (below ``before``) that a finished compaction covers; None if there is none."""
    finished = _read(spark, os.path.join(root, "finished"))
    if finished is None:
        return None
    if before is not None:
        finished = finished.where(F.col("upto") < before)
    return finished.agg(F.max("upto")).first()[0]


def read_batches(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """All stored rows with their batch's number, older versions among them; None if nothing is stored.

    With ``before``, only what was stored by lower numbers counts, so that a
    repeated batch sees the table as it was the first time.
    """
    rows = _read(spark, os.path.join(root, "changes"))
    if rows is None:
        return None
    rows = rows.withColumn("batch", F.col("batch").cast("long"))
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    upto = compacted_upto(spark, root, before)
    if upto is None:
        return rows
    compacted = spark.read.parquet(os.path.join(root, "compacted", f"upto={upto}"))
    return rows.where(F.col("batch") > upto).unionByName(compacted.withColumn("batch", F.lit(upto)))


def newest_rows(stored: DataFrame) -> DataFrame:
    """The rows of each id's newest version; of a version stored twice, those of the later batch."""
    stored = stored.withColumn("_version", F.struct("last_update_time", "batch"))
    newest = F.max("_version").over(Window.partitionBy("id"))
    return stored.withColumn("_newest", newest).where(F.col("_version") == F.col("_newest")).drop("_version", "_newest", "batch")


def compact(spark: SparkSession, root: str, before: int | None = None) -> None:
    """Gather the newest rows of all batches (below ``before``) in one folder, for readers to start from."""
    stored = read_batches(spark, root, before)
    upto = stored.agg(F.max("batch")).first()[0] if stored else None
    finished = _read(spark, os.path.join(root, "finished"))
    if upto is None or (finished and not finished.where(F.col("upto") == upto).isEmpty()):
        return
    newest_rows(stored).write.mode("overwrite").parquet(os.path.join(root, "compacted", f"upto={upto}"))
    spark.range(upto, upto + 1, 1, 1).select(F.col("id").alias("upto")).write.mode("append").parquet(os.path.join(root, "finished"))
