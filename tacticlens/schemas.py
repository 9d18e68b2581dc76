"""Declared schemas of the three inputs and of the derived tables.

Readers use these schemas instead of inference: inference over JSON exports
is slow at scale, turns timestamps into strings and fails on empty lists.
"""

from pyspark.sql import types as T

INDICATOR = T.StructType(
    [
        T.StructField("process_name", T.StringType()),
        T.StructField("sha256", T.StringType()),
        T.StructField("ttps", T.ArrayType(T.StringType())),
    ]
)

ALERTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("legacy_alert_id", T.StringType()),
        T.StructField("org_key", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("severity", T.IntegerType()),
        T.StructField("create_time", T.TimestampType()),
        T.StructField("first_event_time", T.TimestampType()),
        T.StructField("last_update_time", T.TimestampType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("device_os", T.StringType()),
        T.StructField("device_username", T.StringType()),
        T.StructField("process_name", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("sensor_action", T.StringType()),
        T.StructField("workflow_state", T.StringType()),
        T.StructField("report_id", T.StringType()),
        T.StructField("report_name", T.StringType()),
        T.StructField("threat_indicators", T.ArrayType(INDICATOR)),
    ]
)

ALERT_COLUMNS = [f.name for f in ALERTS.fields]

# The types that the alert service raises.
ALERT_TYPES = ["CB_ANALYTICS", "WATCHLIST", "DEVICE_CONTROL"]

CATALOG = T.StructType(
    [
        T.StructField("technique_id", T.StringType()),
        T.StructField("technique", T.StringType()),
        T.StructField("matrix", T.StringType()),
        T.StructField("tactic", T.ArrayType(T.StringType())),
        T.StructField("x_mitre_is_subtechnique", T.BooleanType()),
        T.StructField("revoked", T.BooleanType()),
        T.StructField("platforms", T.ArrayType(T.StringType())),
        T.StructField("description", T.StringType()),
        T.StructField("modified", T.TimestampType()),
    ]
)

CATALOG_COLUMNS = [f.name for f in CATALOG.fields]

REPORT_DOCS = T.StructType(
    [
        T.StructField("requested_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Report fields read out of a report answer, with the type each is cast to.
# Nested object keys are flattened with an underscore.
REPORT_FIELDS = [
    ("report_title", "$.title", "string"),
    ("report_description", "$.description", "string"),
    ("report_severity", "$.severity", "bigint"),
    ("report_timestamp", "$.timestamp", "bigint"),
    ("report_link", "$.link", "string"),
    ("report_visibility", "$.visibility", "string"),
    ("report_tags", "$.tags", "array<string>"),
    ("report_meta_feed", "$.meta.feed", "string"),
    ("report_meta_category", "$.meta.category", "string"),
]

REPORT_COLUMNS = ["report_id"] + [name for name, _, _ in REPORT_FIELDS] + ["fetched_at"]

# Alert-side columns of an unnested TTP row.
TTP_COLUMNS = [c for c in ALERT_COLUMNS if c != "threat_indicators"] + [
    "indicator_pos",
    "threat_indicators_process_name",
    "threat_indicators_sha256",
    "ttp_pos",
    "threat_indicators_ttps",
]

# Columns of an enriched row: alert x indicator x TTP tag x tactic.
ENRICHED_COLUMNS = TTP_COLUMNS + [
    "mitre_technique",
    "technique_id",
    "technique",
    "matrix",
    "tactic_pos",
    "tactic",
]

# Identifies one enriched row.
ENRICHED_KEY = ["id", "indicator_pos", "ttp_pos", "tactic_pos"]

# Columns the layer documents draw on, plus the row key.
LAYER_COLUMNS = [
    "id",
    "indicator_pos",
    "ttp_pos",
    "tactic_pos",
    "legacy_alert_id",
    "process_name",
    "threat_indicators_sha256",
    "severity",
    "reason",
    "tactic",
    "technique",
    "technique_id",
    "device_name",
    "device_username",
    "sensor_action",
    "first_event_time",
]
