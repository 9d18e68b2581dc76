"""Physical plans: the shuffle-join fallback, no Python or cartesian steps, pruned scans."""

import contextlib
import inspect
import io
import os

import pytest

from tacticlens.operators import joins as J
from tacticlens.operators.enrichment import enrich_alerts, technique_dimension, ttp_rows
from tacticlens.operators.versions import latest_versions
from tacticlens.plans import alert_jobs, catalog_jobs, enrichment_jobs, layer_jobs, report_jobs, summary_jobs
from tacticlens.plans.common import current_reports
from tacticlens.sources.reports import parse_report_docs
from tests import golden

SLOW_STEPS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
              "CartesianProduct", "BroadcastNestedLoopJoin")
LAYER_JOBS = ("basic_layer", "devices_layer", "score_layer", "sensor_action_layer", "alert_count_layer",
              "deduped_alert_count_layer", "watchlist_layer", "org_score_layers")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def rows(df):
    return sorted(map(str, df.collect()))


@contextlib.contextmanager
def no_broadcast(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def hot_alerts(spark):
    """The hand-built alerts plus 300 copies of one command-line alert under new ids (made up)."""
    base = golden.alerts(spark)
    hot = base.where("id = 'a1'").crossJoin(spark.range(300).withColumnRenamed("id", "n"))
    hot = hot.selectExpr("concat('hot-', n) AS new_id", "*").drop("id", "n").withColumnRenamed("new_id", "id")
    return base.unionByName(hot.select(*base.columns))


def test_enrichment_shuffle_fallback_matches_broadcast(spark, scratch):
    alerts = latest_versions(hot_alerts(spark))
    golden.catalog(spark).write.parquet(path := os.path.join(scratch, "catalog"))  # a stored table has a known size
    broadcast = enrich_alerts(alerts, spark.read.parquet(path))
    assert "BroadcastHashJoin" in plan_text(broadcast)
    with no_broadcast(spark):
        ttps = ttp_rows(alerts).where("mitre_technique IS NOT NULL")
        shuffled = J.enrich(ttps, technique_dimension(golden.catalog(spark)))
        assert "BroadcastHashJoin" not in plan_text(shuffled)
        assert rows(shuffled) == rows(broadcast)
    # a1 names T1059 in two tags, a3 in one; every hot copy of a1 adds two rows.
    assert broadcast.where("technique_id = 'T1059'").count() == 3 + 300 * 2


def test_report_join_shuffle_fallback_matches_broadcast(spark):
    alerts = latest_versions(golden.alerts(spark))
    reports = parse_report_docs(golden.report_docs(spark))
    broadcast = J.join_reports(alerts, reports)
    with no_broadcast(spark):
        shuffled = J.join_reports(alerts, reports)
        assert "BroadcastHashJoin" not in plan_text(shuffled)
        assert rows(shuffled) == rows(broadcast)


def folder_jobs():
    for module in (alert_jobs, catalog_jobs, enrichment_jobs, summary_jobs, report_jobs):
        for name, job in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(job).parameters)
            if job.__module__ == module.__name__ and params[:2] == ["spark", "folder"]:
                yield f"{module.__name__.rsplit('.', 1)[1]}.{name}", job
    for name in LAYER_JOBS:
        yield f"layer_jobs.{name}", getattr(layer_jobs, name)


@pytest.mark.parametrize("name,job", list(folder_jobs()), ids=lambda x: x if isinstance(x, str) else "")
def test_jobs_have_no_python_or_cartesian_steps(spark, data_dir, name, job):
    text = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    assert not [s for s in SLOW_STEPS if s in text], name


def test_alert_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(summary_jobs.count_by_tactic(spark, os.path.join(data_dir, "sf0.001")))
    scans = [line for line in text.splitlines() if line.strip().startswith("ReadSchema") and "threat_indicators" in line]
    assert scans and all("device_os" not in s and "report_name" not in s for s in scans)


def steps_before_first_shuffle(text: str) -> str:
    """The formatted plan's operator list (the part before the per-node details)."""
    return text.split("\n\n")[0]


def test_hot_keys_are_reduced_before_their_shuffle(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    versions = steps_before_first_shuffle(plan_text(alert_jobs.filter_alert_type(spark, folder)))
    assert "WindowGroupLimit" in versions and versions.count("WindowGroupLimit") >= 2
    counts = plan_text(summary_jobs.count_by_tactic(spark, folder))
    assert "partial_count" in counts
    groups = plan_text(alert_jobs.collapse_alert_groups(spark, folder))
    assert "partial_min_by" in groups
    reports = plan_text(current_reports(spark, folder))
    assert "partial_max_by" in reports
