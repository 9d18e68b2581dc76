"""Writers and readers: exact round trips with quotes, line breaks, blanks, nulls and non-ASCII text."""

import json
import os
from datetime import datetime, timezone

from tacticlens.operators.enrichment import enrich_alerts
from tacticlens.schemas import ALERTS, CATALOG
from tacticlens.sources.catalog import read_technique_catalog
from tests import golden

# Made-up awkward values for the round trips.
AWKWARD = ['say "hi", then leave', "two\nlines", "  edge blanks  ", "", "Gaiév – naïve ✓", "comma,only", "cr\r\nlf"]


def awkward_alerts(spark):
    rows = []
    for i, text in enumerate(AWKWARD):
        r = golden.alert_record(f"x{i}", "CB_ANALYTICS", 9, 30, text, None, None,
                                [golden._ind(text, ["MITRE_T1059_A"])])
        r["reason"] = text
        r["device_username"] = None if i % 2 else "CORP\\ana.ñ"
        r["last_update_time"] = datetime(2024, 1, 30, 1, 2, 3, 456789, tzinfo=timezone.utc)
        rows.append(r)
    return spark.createDataFrame(rows, ALERTS)


def collected(df):
    return sorted(map(str, df.collect()))


def test_catalog_snapshot_reader(spark, scratch):
    path = os.path.join(scratch, "catalog.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write('[\n  {"technique_id": "T1", "technique": "Ünïcode \\"x\\"", "tactic": ["a", "b"],\n'
                '   "revoked": null, "unknown": 5, "modified": "2023-05-06T07:08:09.000001Z"},\n'
                '  {"technique_id": "T2", "x_mitre_is_subtechnique": true}\n]\n')
    rows = {r.technique_id: r for r in read_technique_catalog(spark, path).collect()}
    assert rows["T1"].technique == 'Ünïcode "x"' and rows["T1"].tactic == ["a", "b"] and rows["T1"].matrix is None
    assert rows["T2"].x_mitre_is_subtechnique is True and rows["T2"].tactic is None
    assert read_technique_catalog(spark, path).schema == CATALOG
