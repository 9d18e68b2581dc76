"""The alert search, rankings, the two report runs and the dimension size check."""

import json
import os

from tacticlens.operators import aggregates as A
from tacticlens.operators import topk
from tacticlens.operators.enrichment import enrich_alerts
from tacticlens.operators.filters import filter_min_severity, filter_technique, sort_columns
from tacticlens.operators.layers import ANALYTICS_LAYERS
from tacticlens.operators.search import search_alerts
from tacticlens.operators.watchlist import report_activity
from tacticlens.operators.versions import latest_versions
from tacticlens.plans import layer_jobs, report_jobs
from tacticlens.sources.reports import invalid_report_docs, parse_report_docs
from tests import golden


def write_tables(spark, folder):
    for name, rows in (("alerts", golden.alerts(spark)), ("techniques", golden.catalog(spark)), ("report_docs", golden.report_docs(spark))):
        rows.write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_analytics_report_writes_one_document_at_a_time(spark, scratch, monkeypatch):
    write_tables(spark, scratch)
    written, write = [], layer_jobs.write_layer

    def record(document, path, project, run_ts, layer):
        written.append((layer, document.count()))
        write(document, path, project, run_ts, layer)

    monkeypatch.setattr(layer_jobs, "write_layer", record)
    layers = layer_jobs.analytics_report(spark, scratch, "acme", golden.day(1), out=os.path.join(scratch, "out"))
    assert written == [(layer, 1) for layer in ANALYTICS_LAYERS]
    assert sorted(r.layer for r in layers.collect()) == sorted(ANALYTICS_LAYERS)


def test_every_layer_job_takes_a_name_and_a_description(spark, scratch):
    write_tables(spark, scratch)
    for job in ("basic_layer", "devices_layer", "score_layer", "sensor_action_layer", "alert_count_layer",
                "deduped_alert_count_layer", "subtechnique_layer", "watchlist_layer", "org_score_layers"):
        found = [json.loads(r.value) for r in getattr(layer_jobs, job)(spark, scratch, "Weekly", "Seen this week").collect()]
        assert found and all((d["name"], d["description"]) == ("Weekly", "Seen this week") for d in found), job


def test_report_answers_are_stored_and_set_aside(spark, scratch):
    write_tables(spark, scratch)
    out = os.path.join(scratch, "out")
    stored = report_jobs.parse_report_docs(spark, scratch, out)
    assert sorted(ids(stored, "report_id")) == sorted(ids(parse_report_docs(golden.report_docs(spark)), "report_id"))
    assert spark.read.parquet(f"{out}/quarantine").count() == invalid_report_docs(golden.report_docs(spark)).count()


def ids(df, col="id"):
    return [r[col] for r in df.collect()]


def test_search_filters_then_pages(spark):
    alerts = latest_versions(golden.alerts(spark))
    found = search_alerts(alerts, "CB_ANALYTICS", minimum=3, days=7, as_of=golden.day(31))
    assert [(r.id, r.position) for r in found.collect()] == [("a1", 0), ("a2", 1), ("a3", 2), ("a4", 3)]
    page = search_alerts(alerts, "CB_ANALYTICS", minimum=3, days=7, as_of=golden.day(31), rows=2, start=1)
    assert [(r.id, r.position) for r in page.collect()] == [("a2", 1), ("a3", 2)]


def test_search_keeps_newest_of_each_group(spark):
    alerts = latest_versions(golden.alerts(spark))
    found = search_alerts(alerts, "CB_ANALYTICS", minimum=1, days=7, as_of=golden.day(31), group_by=["device_name"])
    assert ids(found) == ["a1", "a2", "a4"]


def test_search_all_types_and_empty_window(spark):
    alerts = latest_versions(golden.alerts(spark))
    assert len(ids(search_alerts(alerts, "ALL", minimum=1, days=30, as_of=golden.day(31)))) == 10
    assert ids(search_alerts(alerts, "CB_ANALYTICS", as_of=golden.day(1))) == []


def test_named_rankings_match_their_compositions(spark):
    enriched = enrich_alerts(golden.alerts(spark), golden.catalog(spark))
    high = topk.top_high_severity(enriched, 8, 5)
    assert high.collect() == topk.top_by_severity(filter_min_severity(enriched, 8), 5).collect()
    named = topk.top_for_technique(enriched, "Account Manipulation", 5)
    assert named.collect() == topk.top_by_severity(filter_technique(enriched, "Account Manipulation"), 5).collect()


def test_report_activity_counts_each_referenced_report(spark):
    alerts = latest_versions(golden.alerts(spark))
    got = [(r.report_id, r.alerts, r.devices, r.tenants, r.newest_alert)
           for r in report_activity(alerts, parse_report_docs(golden.report_docs(spark))).collect()]
    assert [g[:4] for g in got] == [("r1", 2, 1, 1), ("r2", 1, 1, 1), ("r3", 1, 1, 1)]
    assert got[0][4].day == 25


def test_tactic_severity_cells_sum_to_tactic_counts(spark):
    enriched = enrich_alerts(golden.alerts(spark), golden.catalog(spark))
    cells = A.tactic_severity_matrix(enriched).collect()
    totals = {}
    for c in cells:
        totals[c.tactic] = totals.get(c.tactic, 0) + c["count"]
    assert totals == {r.tactic: r["count"] for r in A.count_by_tactic(enriched).collect()}


def test_weekly_scores_sum_to_technique_scores(spark):
    enriched = enrich_alerts(golden.alerts(spark), golden.catalog(spark))
    weeks = A.technique_score_trend(enriched).collect()
    assert all(w.period.weekday() == 0 and w.period.hour == 0 for w in weeks)
    totals = {}
    for w in weeks:
        totals[w.technique_id] = totals.get(w.technique_id, 0) + w["count"]
    assert totals == {r.technique_id: r["count"] for r in A.technique_scores(enriched).collect()}


def test_weeks_start_in_utc_whatever_the_session(spark):
    enriched = enrich_alerts(golden.alerts(spark), golden.catalog(spark))
    weeks = lambda: sorted((r.s, r.technique_id, r["count"]) for r in A.technique_score_trend(enriched).selectExpr(
        "unix_seconds(period) AS s", "technique_id", "count").collect())
    expected = weeks()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert weeks() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_search_without_a_row_limit_returns_every_match(spark):
    alerts = golden.alerts(spark).drop("id").crossJoin(spark.range(12_000).selectExpr("cast(id AS string) AS id"))
    found = search_alerts(alerts, "ALL", days=400, as_of=golden.day(31), rows=None)
    assert found.count() == alerts.where("severity >= 1").count() > 9999
