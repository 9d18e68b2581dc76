"""Report answers: validity, reasons, the current report per id, field flattening."""

import json

from tacticlens.sources.reports import flatten_report_fields, invalid_report_docs, parse_report_docs
from tests import golden

# Made-up answers of a report lookup service, including broken ones.
DIRTY = [
    ("rx", golden.day(3), 500, "<html><body>upstream timeout</body></html>"),
    ("ry", golden.day(3), 200, '{"id": "ry", "title": "cut off", "tags": ["t10'),
    ("rz", golden.day(3), 200, '["not", "an", "object"]'),
    ("rn", golden.day(3), 200, '{"id": 12345, "title": "numeric id"}'),
    ("rm", golden.day(3), 200, '{"title": "no id"}'),
]


def test_reasons(spark):
    bad = {r.requested_id: r.reason for r in invalid_report_docs(golden.report_docs(spark, DIRTY)).collect()}
    assert bad == {"r404": "no_id", "rx": "not_json", "ry": "not_json", "rz": "not_object", "rn": "no_id",
                   "rm": "no_id"}


def test_exact_repeats_are_listed_once(spark):
    docs = golden.report_docs(spark, DIRTY + DIRTY[:1])
    assert invalid_report_docs(docs).where("requested_id = 'rx'").count() == 1


def test_latest_valid_answer_wins_with_body_tiebreak(spark):
    newer = json.dumps({"id": "r1", "title": "changed", "tags": ["T1105"], "meta": {"feed": "g", "category": "c"},
                        "severity": 7, "timestamp": 1700000000})
    later_broken = ("r1", golden.day(9), 200, '{"id": "r1", "ti')
    tie_a = ("r2", golden.day(5), 200, json.dumps({"id": "r2", "title": "aaa"}))
    tie_b = ("r2", golden.day(5), 200, json.dumps({"id": "r2", "title": "bbb"}))
    docs = golden.report_docs(spark, [("r1", golden.day(8), 200, newer), later_broken, tie_a, tie_b])
    reports = {r.report_id: r for r in parse_report_docs(docs).collect()}
    assert set(reports) == {"r1", "r2", "r3", "r9"}
    r1 = reports["r1"]
    assert (r1.report_title, r1.report_tags, r1.report_meta_feed, r1.report_meta_category,
            r1.report_severity, r1.report_timestamp) == ("changed", ["T1105"], "g", "c", 7, 1700000000)
    assert reports["r2"].report_title == "bbb"
    assert reports["r3"].report_tags is None


def test_text_and_tags_kept_exactly(spark):
    body = json.dumps({"id": "rq", "title": "Gaiév \"quoted\"\nline", "tags": ["  T1272 ", "T1272", None, "attack"]})
    docs = golden.report_docs(spark, [("rq", golden.day(4), 200, body)])
    rq = parse_report_docs(docs).where("report_id = 'rq'").first()
    assert rq.report_title == "Gaiév \"quoted\"\nline" and rq.report_tags == ["  T1272 ", "T1272", None, "attack"]


def test_flatten_keeps_every_valid_lookup(spark):
    docs = golden.report_docs(spark, [("r1", golden.day(8), 200, json.dumps({"id": "r1"}))] + DIRTY)
    flat = flatten_report_fields(docs)
    assert flat.columns[:2] == ["requested_id", "report_id"] and flat.columns[-1] == "fetched_at"
    assert sorted(r.report_id for r in flat.collect()) == ["r1", "r1", "r2", "r3", "r9"]


def test_text_behind_the_object_is_not_a_report(spark):
    docs = golden.report_docs(spark, [(f"j{i}", golden.day(4), 200, '{"id": "j"}' + end) for i, end in enumerate([" junk", "{}", ",1", "}", " \n"])])
    bad = {r.requested_id: r.reason for r in invalid_report_docs(docs).collect() if r.requested_id[0] == "j"}
    assert bad == {f"j{i}": "not_json" for i in range(4)}


def test_repeated_keys_are_valid_json(spark):
    bodies = ['{"id": "k0", "x": 1, "x": 2}', '{"id": "k1", "title": "old", "title": "new", "meta": {"feed": "f", "feed": "g"}, "tags": ["t1234"]}',
              '{"id": 5, "x": 1, "x": 2}', "{'id': 'k3'}", "null"]
    docs = golden.report_docs(spark, [(f"k{i}", golden.day(4), 200, b) for i, b in enumerate(bodies)])
    found = {r.report_id: r for r in parse_report_docs(docs).collect() if r.report_id[0] == "k"}
    assert set(found) == {"k0", "k1"}
    assert (found["k1"].report_title, found["k1"].report_meta_feed, found["k1"].report_tags) == ("new", "g", ["t1234"])
    bad = {r.requested_id: r.reason for r in invalid_report_docs(docs).collect() if r.requested_id[0] == "k"}
    assert bad == {"k2": "no_id", "k3": "not_json", "k4": "not_object"}
