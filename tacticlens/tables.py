"""Access to the stored input tables.

A table folder holds one Parquet dataset per table, named after the table
(``alerts.parquet``, ``techniques.parquet``, ``report_docs.parquet``).
Reading goes through ``spark.read.parquet`` so that filters and column
selections of later steps reach the scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "alerts")


def read_techniques(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "techniques")


def read_report_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_docs")


def no_table_yet(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored there, and for no other reason."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
