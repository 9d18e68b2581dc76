"""Tables written between the steps of a job, so that lost executors cost no step twice."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tacticlens.plans.common import work_folder


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder under the cluster's shared folder and read them back."""
    spark = rows.sparkSession
    path = work_folder(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
