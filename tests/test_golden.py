"""The hand-built alert set through every count, list, ranking and join."""

import pytest

from tacticlens.operators import aggregates as A
from tacticlens.operators import joins as J
from tacticlens.operators import topk
from tacticlens.operators.enrichment import enrich_alerts, technique_dimension
from tacticlens.operators.filters import filter_lookback, filter_min_severity, filter_technique
from tacticlens.operators.unnest import explode_ttps, flatten_indicators
from tacticlens.operators.versions import latest_versions
from tacticlens.operators.watchlist import report_tag_techniques
from tacticlens.sources.reports import parse_report_docs
from tests import golden


@pytest.fixture(scope="module")
def enriched(spark):
    return enrich_alerts(golden.alerts(spark), golden.catalog(spark)).cache()


def pairs(df, k, v):
    return {(r[k], r[v]) for r in df.collect()}


def test_lookback_includes_both_ends(spark):
    rows = filter_lookback(golden.alerts(spark), 7, golden.day(31)).collect()
    assert len(rows) == 7 and "w2" in {r.id for r in rows}


def test_unnesting_counts(spark):
    indicators = flatten_indicators(golden.alerts(spark))
    assert indicators.count() == 6
    assert explode_ttps(indicators).count() == 11


def test_catalog_dimension(spark):
    assert technique_dimension(golden.catalog(spark)).count() == 5


def test_enriched_rows(enriched):
    ids = sorted(r.id for r in enriched.collect())
    assert ids == ["a1"] * 3 + ["a2"] * 3 + ["a3"]


def test_count_series(enriched):
    assert [tuple(r) for r in A.count_by_severity(enriched).collect()] == [(5, 3), (8, 1), (9, 3)]
    assert [tuple(r) for r in A.count_by_tactic(enriched).collect()] == [
        ("privilege-escalation", 1), ("persistence", 2), ("execution", 4)]
    assert [tuple(r) for r in A.count_by_technique(enriched).collect()] == [
        ("Account Manipulation", 1), ("Command Interpreter", 3), ("Scheduled Task", 3)]
    radar = A.tactic_radar_series(A.count_by_tactic(enriched)).first()
    assert radar.theta == ["privilege-escalation", "persistence", "execution"] and radar.r == [1, 2, 4]


def test_scores(enriched):
    assert [tuple(r) for r in A.technique_scores(enriched).collect()] == [("T1098", 1), ("T1053", 3), ("T1059", 3)]
    assert A.max_technique_score(enriched).first().max_count == 3


def test_pairs_and_devices(enriched):
    assert pairs(A.tactic_technique_pairs(enriched), "tactic", "technique_id") == {
        ("execution", "T1053"), ("execution", "T1059"), ("persistence", "T1053"),
        ("persistence", "T1098"), ("privilege-escalation", "T1053")}
    devices = {(r.tactic, r.technique_id): r.devices_text for r in A.devices_by_technique(enriched).collect()}
    assert devices[("execution", "T1059")] == "host-b, host-a"
    assert devices[("persistence", "T1098")] == "host-b"
    assert {devices[(t, "T1053")] for t in ("execution", "persistence", "privilege-escalation")} == {"host-a"}


def test_alert_lists(enriched):
    actions = {r.technique_id: (r.score, r.alerts_text) for r in A.alert_actions_by_technique(enriched).collect()}
    assert actions == {"T1053": (1, "a2"), "T1059": (2, "a1 (DENY),\n\na3 (TERMINATE)"),
                       "T1098": (1, "a1 (DENY)")}
    ids = {r.technique_id: (r.score, r.alerts_text) for r in A.alert_ids_by_technique(enriched).collect()}
    assert ids == {"T1053": (3, "a2,\n\na2,\n\na2"), "T1059": (3, "a1,\n\na1,\n\na3"), "T1098": (1, "a1")}
    deduped = {r.technique_id: (r.score, r.alerts) for r in A.alert_ids_by_technique(enriched, dedupe=True).collect()}
    assert deduped["T1059"] == (2, ["a1", "a3"])


def test_capped_lists_keep_full_scores(enriched):
    capped = {r.technique_id: (r.score, r.alerts) for r in A.alert_ids_by_technique(enriched, max_items=1).collect()}
    assert capped["T1059"] == (3, ["a1"]) and capped["T1053"] == (3, ["a2"])
    full = {r.technique_id: tuple(r) for r in A.alert_ids_by_technique(enriched).collect()}
    wide = {r.technique_id: tuple(r) for r in A.alert_ids_by_technique(enriched, max_items=100).collect()}
    assert full == wide


def test_rankings(enriched):
    high = topk.top_by_severity(filter_min_severity(enriched, 8), 5).collect()
    assert [r.id for r in high] == ["a1", "a1", "a1", "a3"] and [r.rank for r in high] == [1, 2, 3, 4]
    named = topk.top_by_severity(filter_technique(enriched, "Account Manipulation"), 5).collect()
    assert [r.id for r in named] == ["a1"]


def test_distinct_alert_counts(enriched):
    assert pairs(A.distinct_alerts_by(enriched, "tactic"), "tactic", "alerts") == {
        ("execution", 3), ("persistence", 2), ("privilege-escalation", 1)}


def test_watchlist_joins(spark):
    alerts = latest_versions(golden.alerts(spark))
    reports = parse_report_docs(golden.report_docs(spark))
    assert {r.report_id for r in J.distinct_report_ids(alerts).collect()} == {"r1", "r2", "r3", "r404"}
    assert {r.report_id for r in J.referenced_reports(reports, alerts).collect()} == {"r1", "r2", "r3"}
    assert {r.report_id for r in J.unresolved_reports(alerts, reports).collect()} == {"r404"}
    assert sorted(r.id for r in J.join_reports(alerts, reports).collect()) == ["w1", "w2", "w3", "w4"]
    named = {r.technique_id for r in report_tag_techniques(alerts, reports).collect()}
    assert named == {"T1003", "T1059", "T8080"}


def test_collapse_groups_picks_newest(spark):
    groups = A.collapse_alert_groups(golden.alerts(spark), ["device_name"]).collect()
    picked = {r.device_name: (r.id, r.group_size) for r in groups}
    assert picked == {"host-b": ("a1", 1), "host-a": ("a2", 2), "host-c": ("a4", 2), "host-d": ("w1", 5)}


def test_page_positions(spark):
    page = topk.page_alerts(golden.alerts(spark), rows=3, start=2).collect()
    assert [(r.id, r.position) for r in page] == [("a3", 2), ("a4", 3), ("a5", 4)]


def test_results_do_not_depend_on_partitioning(spark, enriched):
    spread = enrich_alerts(golden.alerts(spark).repartition(7), golden.catalog(spark).repartition(3))
    assert sorted(map(tuple, A.alert_ids_by_technique(spread).collect())) == \
        sorted(map(tuple, A.alert_ids_by_technique(enriched).collect()))
