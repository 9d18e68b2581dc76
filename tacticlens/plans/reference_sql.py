"""Reference SQL (DuckDB dialect) for the shared steps of the jobs.

Each job module composes these named steps with its own final SELECT, over
views named ``alerts``, ``techniques`` and ``report_docs``.  They restate
what a job returns in plain SQL so tests can compare the Spark plan with an
independent engine.
"""

CURRENT_ALERTS = """current_alerts AS (
    SELECT * FROM alerts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_update_time DESC) = 1
)"""

INDICATOR_ROWS = """indicator_rows AS (
    SELECT * EXCLUDE (threat_indicators, _i),
           CAST(_i - 1 AS INTEGER) AS indicator_pos,
           threat_indicators[_i].process_name AS threat_indicators_process_name,
           threat_indicators[_i].sha256 AS threat_indicators_sha256,
           threat_indicators[_i].ttps AS threat_indicators_ttps
    FROM (SELECT *, unnest(generate_series(1, len(threat_indicators))) AS _i
          FROM current_alerts WHERE len(threat_indicators) > 0)
)"""

TTP_ROWS = """ttp_rows AS (
    SELECT * EXCLUDE (threat_indicators_ttps, _j),
           CAST(_j - 1 AS INTEGER) AS ttp_pos,
           threat_indicators_ttps[_j] AS threat_indicators_ttps
    FROM (SELECT *, unnest(CASE WHEN coalesce(len(threat_indicators_ttps), 0) = 0
                                THEN [NULL::BIGINT]
                                ELSE generate_series(1, len(threat_indicators_ttps)) END) AS _j
          FROM indicator_rows)
)"""

TECHNIQUE_ROWS = """technique_rows AS (
    SELECT technique_id, technique, matrix,
           CAST(_k - 1 AS INTEGER) AS tactic_pos, tactic[_k] AS tactic
    FROM (SELECT *, unnest(CASE WHEN coalesce(len(tactic), 0) = 0 THEN [NULL::BIGINT]
                               ELSE generate_series(1, len(tactic)) END) AS _k
          FROM techniques
          WHERE NOT coalesce(revoked, false) AND x_mitre_is_subtechnique = false)
)"""

ENRICHED = """enriched AS (
    SELECT t.*, c.technique_id, c.technique, c.matrix, c.tactic_pos, c.tactic
    FROM (SELECT *, nullif(regexp_extract(threat_indicators_ttps, 'MITRE_([^_]*)_', 1), '') AS mitre_technique
          FROM ttp_rows WHERE type = 'CB_ANALYTICS') t
    JOIN technique_rows c ON t.mitre_technique = c.technique_id
)"""

ENRICHED_OF_ALL_TYPES = ENRICHED.replace(" WHERE type = 'CB_ANALYTICS'", "")

VALID_REPORT_DOCS = """report_answers AS (
    SELECT *, CASE
        WHEN NOT json_valid(body) THEN 'not_json'
        WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
        WHEN coalesce(json_type(body, '$.id'), '') <> 'VARCHAR' THEN 'no_id'
        END AS reason
    FROM report_docs
),
report_fields AS (
    SELECT requested_id,
           json_extract_string(body, '$.id') AS report_id,
           json_extract_string(body, '$.title') AS report_title,
           json_extract_string(body, '$.description') AS report_description,
           TRY_CAST(json_extract(body, '$.severity') AS BIGINT) AS report_severity,
           TRY_CAST(json_extract(body, '$.timestamp') AS BIGINT) AS report_timestamp,
           json_extract_string(body, '$.link') AS report_link,
           json_extract_string(body, '$.visibility') AS report_visibility,
           CAST(json_extract(body, '$.tags') AS VARCHAR[]) AS report_tags,
           json_extract_string(body, '$.meta.feed') AS report_meta_feed,
           json_extract_string(body, '$.meta.category') AS report_meta_category,
           fetched_at, body
    FROM report_answers WHERE reason IS NULL
)"""

CURRENT_REPORTS = """current_reports AS (
    SELECT * EXCLUDE (requested_id, body) FROM report_fields
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY fetched_at DESC, body DESC) = 1
)"""


def with_steps(*steps: str) -> str:
    return "WITH " + ",\n".join(steps) + "\n"


ENRICHED_STEPS = with_steps(CURRENT_ALERTS, INDICATOR_ROWS, TTP_ROWS, TECHNIQUE_ROWS, ENRICHED)
REPORT_STEPS = with_steps(CURRENT_ALERTS, VALID_REPORT_DOCS, CURRENT_REPORTS)
