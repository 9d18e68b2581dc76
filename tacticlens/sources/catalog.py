"""The technique catalog snapshot, stored as one JSON array of technique objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacticlens.schemas import CATALOG


def read_technique_catalog(spark: SparkSession, path: str, schema=CATALOG) -> DataFrame:
    """One row per array element under the declared catalog schema.

    The array is one multi-line document, read whole; absent keys are null
    and unknown keys are dropped.  ``schema=None`` infers one instead.
    """
    reader = spark.read.option("multiLine", True).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
