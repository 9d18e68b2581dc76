"""Column functions: technique-id extraction, labels, list joins."""

import pytest
from pyspark.sql import functions as F

from tacticlens.functions.extract import alert_action_label, join_list, technique_from_tag, technique_from_ttp

TTP_CASES = [
    ("MITRE_T1059_CMD", "T1059"),
    ("MITRE_T1059_001_PS", "T1059"),
    ("MITRE_T1059.001_PS", "T1059.001"),
    ("X_MITRE_T1003_A_MITRE_T1055_B", "T1003"),
    ("MITRE_T1059", None),
    ("mitre_T1059_X", None),
    ("mitre_t1059_x", None),
    ("MITRE__X", None),
    ("NETWORK_ACCESS", None),
    (None, None),
    ("MITRE_T10\n59_X", "T10\n59"),
]

TAG_CASES = [
    ("t1059", "T1059"),
    ("t1059.001", "T1059"),
    ("attack.t1003,t1055", "T1003"),
    ("port8080", "T8080"),
    ("t12345", "T1234"),
    (" T1566 ", "T1566"),
    ("TA0002", None),
    ("t105", None),
    ("attack", None),
    (None, None),
]


def test_technique_from_ttp(spark):
    df = spark.createDataFrame(TTP_CASES, "tag string, expected string")
    got = df.select("expected", technique_from_ttp("tag").alias("got")).collect()
    assert [(r.expected, r.got) for r in got] == [(e, e) for _, e in TTP_CASES]


def test_technique_from_tag(spark):
    df = spark.createDataFrame(TAG_CASES, "tag string, expected string")
    got = df.select("expected", technique_from_tag("tag").alias("got")).collect()
    assert [(r.expected, r.got) for r in got] == [(e, e) for _, e in TAG_CASES]


@pytest.mark.parametrize("strict_tag,expected", [("port8080", None), ("t1059", "T1059"), ("x t1566 y", "T1566")])
def test_strict_tag_needs_word_boundaries(spark, strict_tag, expected):
    row = spark.createDataFrame([(strict_tag,)], "tag string").select(technique_from_tag("tag", strict=True)).first()
    assert row[0] == expected


def test_alert_action_label(spark):
    df = spark.createDataFrame([("a1", "DENY"), ("a2", None), ("a3", "")], "id string, sensor_action string")
    labels = [r[0] for r in df.select(alert_action_label()).collect()]
    assert labels == ["a1 (DENY)", "a2", "a3 ()"]


def test_join_list_of_empty_list_is_empty_text(spark):
    df = spark.createDataFrame([(["b", "a"],), ([],)], "xs array<string>")
    assert [r[0] for r in df.select(join_list("xs", ", ")).collect()] == ["b, a", ""]


def test_no_python_udf_in_extraction_plan(spark):
    df = spark.createDataFrame(TTP_CASES, "tag string, expected string").select(
        technique_from_ttp("tag"), technique_from_tag(F.col("tag")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
