"""A small hand-built alert set with known results.

All values are made up for the tests.  Times are midnight UTC on the given
day of January 2024; an alert's three times are equal.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from tacticlens.schemas import ALERTS, CATALOG, REPORT_DOCS


def day(d: int) -> datetime:
    return datetime(2024, 1, d, tzinfo=timezone.utc)


def _ind(sha, tags):
    return {"process_name": "p.exe", "sha256": sha, "ttps": tags}


# id, type, severity, day, device, sensor action, report, indicators
ALERT_ROWS = [
    ("a1", "CB_ANALYTICS", 9, 30, "host-b", "DENY", None,
     [_ind("h1", ["MITRE_T1059_CMD", "MITRE_T1098_ACCT"]), _ind("h2", ["MITRE_T1059_001_PS"])]),
    ("a2", "CB_ANALYTICS", 5, 29, "host-a", None, None, [_ind("h3", ["MITRE_T1053_TASK", "NETWORK_ACCESS"])]),
    ("a3", "CB_ANALYTICS", 8, 28, "host-a", "TERMINATE", None,
     [_ind("h4", ["MITRE_T1059_CMD", "MITRE_T1059.001_PS"]), _ind("h5", [])]),
    ("a4", "CB_ANALYTICS", 3, 27, "host-c", None, None, []),
    ("a5", "CB_ANALYTICS", 2, 26, "host-c", None, None,
     [_ind("h6", ["MITRE_T1059", "MITRE_T9999_X", "MITRE_T1086_OLD"])]),
    ("w1", "WATCHLIST", 4, 25, "host-d", None, "r1", []),
    ("w2", "WATCHLIST", 4, 24, "host-d", None, "r1", []),
    ("w3", "WATCHLIST", 4, 23, "host-d", None, "r2", []),
    ("w4", "WATCHLIST", 4, 22, "host-d", None, "r3", []),
    ("w5", "WATCHLIST", 4, 21, "host-d", None, "r404", []),
]

# technique_id, technique, tactics, sub-technique flag, revoked
CATALOG_ROWS = [
    ("T1059", "Command Interpreter", ["execution"], False, None),
    ("T1053", "Scheduled Task", ["execution", "persistence", "privilege-escalation"], False, None),
    ("T1098", "Account Manipulation", ["persistence"], False, False),
    ("T1059.001", "PowerShell", ["execution"], True, None),
    ("T1086", "Old", ["execution"], False, True),
    ("T9999", "Unflagged", ["impact"], None, None),
]

# report id, tags (title equals the id)
REPORT_ROWS = [
    ("r1", ["attack", "t1059", "T1003.001"]),
    ("r2", ["T1059", "port8080", "TA0002"]),
    ("r3", None),
    ("r9", ["t1566"]),
]


def alert_record(aid, atype, severity, d, device, action, report, indicators, version=None):
    t = day(d)
    return {
        "id": aid, "legacy_alert_id": "L" + aid, "org_key": "org-1", "type": atype, "severity": severity,
        "create_time": t, "first_event_time": t, "last_update_time": version or t,
        "device_id": 1, "device_name": device, "device_os": "WINDOWS", "device_username": "u",
        "process_name": "p.exe", "reason": "r", "sensor_action": action, "workflow_state": "OPEN",
        "report_id": report, "report_name": report, "threat_indicators": indicators,
    }


def alerts(spark):
    return spark.createDataFrame([alert_record(*r) for r in ALERT_ROWS], ALERTS)


def catalog(spark):
    rows = [{"technique_id": tid, "technique": name, "matrix": "mitre-attack", "tactic": tactics,
             "x_mitre_is_subtechnique": sub, "revoked": revoked, "platforms": ["windows"],
             "description": "d", "modified": day(1)} for tid, name, tactics, sub, revoked in CATALOG_ROWS]
    return spark.createDataFrame(rows, CATALOG)


def report_docs(spark, extra=()):
    rows = [(rid, day(2), 200, json.dumps({"id": rid, "title": rid, "tags": tags, "meta": {"feed": "f"}}))
            for rid, tags in REPORT_ROWS]
    rows.append(("r404", day(2), 404, json.dumps({"success": False, "message": "report r404 not found"})))
    rows.extend(extra)
    return spark.createDataFrame(rows, REPORT_DOCS)
