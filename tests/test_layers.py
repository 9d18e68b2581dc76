"""Layer documents: key order, entry order, optional keys, empty inputs."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tacticlens.functions.layers import layer_document
from tacticlens.operators import aggregates as A
from tacticlens.operators import layers as L
from tacticlens.operators.enrichment import enrich_alerts
from tacticlens.operators.filters import project_layer_columns
from tacticlens.operators.versions import latest_versions
from tacticlens.operators.watchlist import report_tag_techniques
from tacticlens.sources.reports import parse_report_docs
from tests import golden

HEADER = ["name", "description", "domain", "version", "filters", "sorting", "techniques", "gradient",
          "legendItems", "metadata", "showTacticRowBackground", "tacticRowBackground"]
ENTRY_KEYS = ["techniqueID", "tactic", "score", "color", "comment", "enabled", "metadata", "showSubtechniques"]


@pytest.fixture(scope="module")
def enriched(spark):
    return project_layer_columns(enrich_alerts(golden.alerts(spark), golden.catalog(spark))).cache()


def doc(df):
    row = df.first()
    return json.loads(row.value)


def test_basic_layer(enriched):
    d = doc(L.basic_layer(enriched))
    assert list(d) == HEADER
    assert d["version"] == "4.2" and d["sorting"] == 3 and "maxValue" not in d
    assert d["gradient"] == {"colors": ["#ffffff", "#78BE20"], "minValue": 0, "maxValue": 1}
    assert [(e["tactic"], e["techniqueID"]) for e in d["techniques"]] == [
        ("execution", "T1053"), ("execution", "T1059"), ("persistence", "T1053"),
        ("persistence", "T1098"), ("privilege-escalation", "T1053")]
    assert all(list(e) == ENTRY_KEYS and e["metadata"] == "" and e["score"] == 1 for e in d["techniques"])


def test_document_takes_finished_entry_texts_as_they_are(spark):
    texts = ['{"techniqueID":"T1","comment":"a\\n\\"b\\""}', '{"techniqueID":"T2"}']
    text = spark.range(1).select(layer_document(F.array(*map(F.lit, texts)), "n", "d", "4.2", ["#ffffff"])).first()[0]
    assert f'"techniques":[{",".join(texts)}],' in text
    assert json.loads(text)["techniques"] == [json.loads(t) for t in texts]


def test_null_tactic_entry_has_no_tactic_key_and_comes_first(spark):
    catalog = golden.catalog(spark).where("technique_id = 'T1098'").selectExpr(
        "technique_id", "technique", "matrix", "cast(array() as array<string>) as tactic",
        "x_mitre_is_subtechnique", "revoked", "platforms", "description", "modified")
    rows = enrich_alerts(golden.alerts(spark), catalog.unionByName(golden.catalog(spark).where("technique_id='T1059'")))
    entries = doc(L.basic_layer(rows))["techniques"]
    assert entries[0] == {"techniqueID": "T1098", "score": 1, "color": "", "comment": "", "enabled": True,
                          "metadata": "", "showSubtechniques": False}


def test_score_layer(enriched):
    d = doc(L.score_layer(enriched))
    assert list(d) == HEADER + ["maxValue"] and d["maxValue"] == 3
    assert d["legendItems"] == [{"color": "#ffffff", "label": "No alerts or events"},
                                {"color": "#0091da", "label": "TTP identified"}]
    assert [(e["techniqueID"], e["score"]) for e in d["techniques"]] == [("T1098", 1), ("T1053", 3), ("T1059", 3)]
    assert all("tactic" not in e and e["metadata"] == [] for e in d["techniques"])


def test_devices_and_alert_layers(enriched):
    devices = doc(L.devices_layer(enriched))["techniques"]
    assert devices[1]["metadata"] == [{"name": "Device(s)", "value": "host-b, host-a"}]
    actions = doc(L.sensor_action_layer(enriched))
    assert actions["maxValue"] == 3
    assert [(e["techniqueID"], e["score"]) for e in actions["techniques"]] == [("T1053", 1), ("T1059", 2), ("T1098", 1)]
    counts = doc(L.alert_count_layer(enriched))["techniques"]
    assert counts[1]["metadata"] == [{"name": "Alert ID", "value": "a1,\n\na1,\n\na3"}]
    deduped = doc(L.alert_count_layer(enriched, dedupe=True))
    assert deduped["maxValue"] == 3 and deduped["techniques"][1]["score"] == 2


@pytest.fixture(scope="module")
def odd_rows(spark):
    # Made-up names with quotes, line breaks and blanks, over several hours.
    names = ['a"b', "", None, "c\\d", "é\n", " e "]
    return spark.createDataFrame(
        [("T1", "t", f"id{i % 9}\t\"", names[i % 6], [None, "DENY"][i % 2], datetime(2026, 1, 1, i % 5) if i % 7 else None)
         for i in range(60)], "technique_id string, tactic string, id string, device_name string, sensor_action string, first_event_time timestamp")


def test_action_and_device_lists_are_joined_as_text_hour_by_hour(odd_rows):
    for layer, lists, text in ((L.sensor_action_layer(odd_rows), A.alert_actions_by_technique(odd_rows), "alerts_text"),
                               (L.devices_layer(odd_rows), A.devices_by_technique(odd_rows), "devices_text")):
        assert doc(layer)["techniques"][0]["metadata"][0]["value"] == lists.first()[text]
        assert "flatten" not in layer._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("dedupe", [False, True])
def test_alert_id_lists_are_joined_as_text_hour_by_hour(odd_rows, dedupe):
    layer, row = L.alert_count_layer(odd_rows, dedupe=dedupe), A.alert_ids_by_technique(odd_rows, dedupe=dedupe).first()
    entry = doc(layer)["techniques"][0]
    assert (entry["metadata"][0]["value"], entry["score"]) == (row.alerts_text, row.score)
    assert "flatten" not in layer._jdf.queryExecution().optimizedPlan().toString()


def test_empty_input_gives_empty_layers_without_max(spark, enriched):
    empty = enriched.limit(0)
    for layer in L.analytics_layers(empty).collect():
        d = json.loads(layer.value)
        assert d["techniques"] == [] and d["legendItems"] == [] and "maxValue" not in d


def test_analytics_layers_are_five(enriched):
    assert [r.layer for r in L.analytics_layers(enriched).collect()] == list(L.ANALYTICS_LAYERS)


def test_watchlist_layer(spark):
    alerts = latest_versions(golden.alerts(spark))
    reports = parse_report_docs(golden.report_docs(spark))
    d = doc(L.watchlist_layer(report_tag_techniques(alerts, reports)))
    assert list(d) == [k for k in HEADER if k != "sorting"]
    assert d["version"] == "4.1" and d["gradient"]["colors"] == ["#ffffff", "#7F35B2"]
    assert [e["techniqueID"] for e in d["techniques"]] == ["T1003", "T1059", "T8080"]
    assert all(e["metadata"] == "" and "tactic" not in e for e in d["techniques"])


def test_org_layers(spark):
    rows = enrich_alerts(golden.alerts(spark), golden.catalog(spark))
    other = rows.where("id = 'a2'").withColumn("org_key", rows["org_key"].substr(1, 3))
    layers = {r.org_key: json.loads(r.value) for r in L.org_score_layers(rows.where("id <> 'a2'").unionByName(other)).collect()}
    assert layers["org"]["maxValue"] == 3 and len(layers["org"]["techniques"]) == 1
    assert layers["org-1"]["maxValue"] == 3


def test_scaled_gradient_runs_to_the_largest_score(spark, enriched):
    scaled = doc(L.score_layer(enriched, scale_gradient=True))
    assert scaled["gradient"]["maxValue"] == scaled["maxValue"] == 3
    assert doc(L.score_layer(enriched))["gradient"]["maxValue"] == 1
    empty = doc(L.score_layer(enriched.limit(0), scale_gradient=True))
    assert empty["gradient"]["maxValue"] == 1 and "maxValue" not in empty
