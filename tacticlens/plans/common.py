"""Shared inputs of the jobs: current alerts, the enriched set, reports, work folders."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacticlens.operators.enrichment import enrich_alerts
from tacticlens.operators.versions import latest_versions
from tacticlens.sources.reports import parse_report_docs
from tacticlens.tables import read_alerts, read_report_docs, read_techniques

# Reference time of the stored alert span's end; jobs that take a lookback
# or a run time use it unless the caller pins another.
DEFAULT_AS_OF = datetime(2026, 9, 1, tzinfo=timezone.utc)
DEFAULT_PROJECT = "default"


def current_alerts(spark: SparkSession, folder: str, created_since: datetime | None = None) -> DataFrame:
    """For each alert id, the row with the greatest ``last_update_time``.

    A job that only uses alerts created since some time names it.  No alert is
    updated before it is created, so older updates need not be read.
    """
    alerts = read_alerts(spark, folder)
    if created_since:
        alerts = alerts.where(F.col("last_update_time") >= F.lit(created_since))
    return latest_versions(alerts)


def enriched_alerts(spark: SparkSession, folder: str, alert_type: str = "CB_ANALYTICS",
                    created_since: datetime | None = None) -> DataFrame:
    return enrich_alerts(current_alerts(spark, folder, created_since), read_techniques(spark, folder), alert_type)


def current_reports(spark: SparkSession, folder: str) -> DataFrame:
    return parse_report_docs(read_report_docs(spark, folder))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    The folder also becomes the checkpoint folder of ``checkpoint()`` calls.
    On a cluster the setting is required.  In local mode, where every task
    runs on this machine, a session without it gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        if named:
            sc.setCheckpointDir(named)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tacticlens-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's output under the shared folder."""
    return os.path.join(shared_folder(spark), "tacticlens", f"{name}-{uuid.uuid4().hex[:12]}")
