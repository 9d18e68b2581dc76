"""The alert file stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tacticlens.schemas import ALERTS


def alert_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert rows as a stream of Parquet files under ``path``, in arrival order.

    The file source records in its checkpoint which files it has read, so a
    restarted query resumes where it stopped.  A single local file is
    streamed from its folder with a name filter.
    """
    reader = spark.readStream.schema(ALERTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def run_until_caught_up(query) -> None:
    """Wait for an ``availableNow`` query and raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
