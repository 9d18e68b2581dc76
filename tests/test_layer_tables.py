"""Layer documents and approximate counts on the stored tables, against brute force.

The enriched rows of the small tables are collected and the layers' scores,
annotations and maxima are recomputed in plain Python; the approximate device
counts are compared with exact distinct counts.
"""

import json
import os
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tacticlens.operators import aggregates as A
from tacticlens.operators import layers as L
from tacticlens.operators.enrichment import enrich_alerts
from tacticlens.operators.filters import project_layer_columns
from tacticlens.operators.versions import latest_versions
from tacticlens.operators.watchlist import report_tag_techniques
from tacticlens.sources.device_sketches import devices_between, read_daily_sketches, rolling_devices, write_daily_sketches
from tacticlens.sources.reports import parse_report_docs
from tacticlens.tables import read_alerts, read_report_docs, read_techniques


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def enriched(spark, folder):
    rows = enrich_alerts(latest_versions(read_alerts(spark, folder)), read_techniques(spark, folder)).cache()
    yield rows
    rows.unpersist()


@pytest.fixture(scope="module")
def rows(enriched):
    return [r.asDict() for r in enriched.collect()]


def doc(df):
    return json.loads(df.first().value)


def scores(d):
    return {t["techniqueID"]: t["score"] for t in d["techniques"]}


def test_score_layer_is_rows_per_technique(enriched, rows):
    d = doc(L.score_layer(project_layer_columns(enriched)))
    expected = Counter(r["technique_id"] for r in rows)
    assert scores(d) == dict(expected)
    assert d["maxValue"] == max(expected.values())


def test_alert_count_layer_lists_every_row(enriched, rows):
    d = doc(L.alert_count_layer(enriched))
    per_technique = defaultdict(list)
    for r in rows:
        per_technique[r["technique_id"]].append(r["id"])
    for entry in d["techniques"]:
        listed = entry["metadata"][0]["value"].split(",\n\n") if entry["metadata"][0]["value"] else []
        assert sorted(listed) == sorted(per_technique[entry["techniqueID"]])
        assert entry["score"] == len(per_technique[entry["techniqueID"]])
    assert set(scores(d)) == set(per_technique)


def test_sensor_action_layer_counts_distinct_combinations(enriched, rows):
    d = doc(L.sensor_action_layer(enriched))
    combos = defaultdict(set)
    for r in rows:
        combos[r["technique_id"]].add((r["device_name"], r["id"], r["sensor_action"]))
    assert scores(d) == {t: len(c) for t, c in combos.items()}
    assert d["maxValue"] == max(Counter(r["technique_id"] for r in rows).values())


def test_devices_layer_names_each_pair_devices(enriched, rows):
    d = doc(L.devices_layer(enriched))
    devices = defaultdict(set)
    for r in rows:
        if r["tactic"] is not None:
            devices[(r["tactic"], r["technique_id"])].add(r["device_name"])
    got = {}
    for t in d["techniques"]:
        text = t["metadata"][0]["value"]
        got[(t["tactic"], t["techniqueID"])] = set(text.split(", ")) if text else set()
    assert got == {k: {v for v in names if v is not None} for k, names in devices.items()}


def test_watchlist_layer_matches_report_tags(spark, folder):
    alerts = latest_versions(read_alerts(spark, folder))
    reports = parse_report_docs(read_report_docs(spark, folder))
    d = doc(L.watchlist_layer(report_tag_techniques(alerts, reports)))
    expected = sorted(r.technique_id for r in report_tag_techniques(alerts, reports).collect())
    assert [t["techniqueID"] for t in d["techniques"]] == expected
    assert all(t["score"] == 1 for t in d["techniques"])


def test_org_layers_cover_each_tenant(enriched, rows):
    layers = {r.org_key: json.loads(r.value) for r in L.org_score_layers(enriched).collect()}
    per_org = defaultdict(Counter)
    for r in rows:
        per_org[r["org_key"]][r["technique_id"]] += 1
    assert {k: scores(v) for k, v in layers.items()} == {k: dict(v) for k, v in per_org.items()}


def test_approx_devices_close_to_exact(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    enriched = enrich_alerts(latest_versions(read_alerts(spark, folder)), read_techniques(spark, folder))
    approx = {r.technique_id: r.devices_estimate for r in A.approx_devices_by_technique(enriched).collect()}
    exact = {r.technique_id: r.n for r in
             enriched.groupBy("technique_id").agg(F.count_distinct("device_name").alias("n")).collect()}
    assert set(approx) == set(exact)
    for technique, n in exact.items():
        assert abs(approx[technique] - n) <= max(2, 0.05 * n), technique


@pytest.mark.parametrize("cap", [1, 2, 5])
def test_capped_lists_are_prefixes_of_full_lists(enriched, cap):
    for build in (lambda **kw: A.alert_ids_by_technique(enriched, **kw),
                  lambda **kw: A.alert_ids_by_technique(enriched, dedupe=True, **kw),
                  lambda **kw: A.alert_actions_by_technique(enriched, **kw)):
        full = {r.technique_id: r for r in build(with_row_count=True).collect()}
        capped = {r.technique_id: r for r in build(max_items=cap, with_row_count=True).collect()}
        assert set(capped) == set(full)
        for technique, r in capped.items():
            assert r.alerts == full[technique].alerts[:cap]
            assert (r.score, r.row_count) == (full[technique].score, full[technique].row_count)


def test_devices_of_any_span_from_daily_sketches(spark, enriched, rows, scratch):
    write_daily_sketches(enriched, scratch)
    write_daily_sketches(enriched.where("create_time < timestamp'2026-07-01'"), scratch)
    seen = defaultdict(set)
    for r in rows:
        seen[r["technique_id"], r["create_time"].date()].add(r["device_id"])
    sketches = read_daily_sketches(spark, scratch)
    for days in (1, 30):
        found = {(r.technique_id, r.day): r.devices_estimate for r in rolling_devices(sketches, days).collect()}
        assert set(found) == set(seen)
        for (technique, day), estimate in found.items():
            exact = set().union(*(seen.get((technique, day - timedelta(days=n)), ()) for n in range(days))) - {None}
            assert abs(estimate - len(exact)) <= 0.05 * len(exact)
    first, last = date(2026, 6, 20), date(2026, 8, 3)
    for r in devices_between(sketches, first, last).collect():
        exact = set().union(*(d for (t, day), d in seen.items() if t == r.technique_id and first <= day <= last)) - {None}
        assert abs(r.devices_estimate - len(exact)) <= 0.05 * len(exact)
