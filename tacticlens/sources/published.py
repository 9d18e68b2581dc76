"""Runs whose many outputs appear together or not at all.

Every attempt at a run writes to folders of its own, ``<kind>/attempt=<name>``.  Only when all outputs
are complete does one further row in the table ``published`` name that attempt.
Readers follow this table, so a run stopped midway shows nothing, and a
repeated run takes the place of the earlier one in one step.  Folders of
attempts that no reader follows any more may be removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacticlens.sources.layers import LAYER_FILES_SCHEMA
from tacticlens.tables import no_table_yet

PUBLISHED = "project string, run string, attempt string, published_at long"


def new_attempt() -> str:
    return uuid.uuid4().hex


def attempt_folder(root: str, kind: str, attempt: str) -> str:
    """Where an attempt writes its outputs of one kind."""
    return f"{root}/{kind}/attempt={attempt}"


def publish(spark: SparkSession, root: str, project: str, run: str, attempt: str) -> None:
    """Let readers see the attempt as the project's run."""
    spark.createDataFrame([(project, run, attempt, time.time_ns())], PUBLISHED).coalesce(1).write.mode("append").parquet(f"{root}/published")


def published_attempts(spark: SparkSession, root: str) -> DataFrame:
    """``(project, run, attempt)``: the attempt that counts for each run."""
    try:
        rows = spark.read.schema(PUBLISHED).parquet(f"{root}/published")
    except AnalysisException as error:
        if not no_table_yet(error):
            raise
        rows = spark.createDataFrame([], PUBLISHED)
    return rows.groupBy("project", "run").agg(F.max_by("attempt", F.struct("published_at", "attempt")).alias("attempt"))


def read_published_layers(spark: SparkSession, root: str) -> DataFrame:
    """``(project, run, layer, value)`` of every published run."""
    attempts = published_attempts(spark, root)
    if attempts.isEmpty():
        return spark.createDataFrame([], "project string, run string, layer string, value string")
    files = spark.read.schema(f"{LAYER_FILES_SCHEMA}, attempt string").text(f"{root}/layers")
    return files.join(attempts, ["project", "run", "attempt"]).select("project", "run", "layer", "value")
