"""The prediction log and feedback queries in DuckDB SQL."""

from shortlist.queries.shared_sql import (
    FEEDBACK_CALLS,
    CATEGORY_LIST,
    DECODED_LOG,
    FINAL_OUTCOMES,
    time_bucket,
    build_statement,
    tick,
)

LOG_RANGE_SCAN = """
SELECT * FROM prediction_logs
WHERE ts >= TIMESTAMPTZ '2025-03-10 17:00:00+00' AND ts < TIMESTAMPTZ '2025-03-11 14:00:00+00'"""

DECODE_LOG_FEATURES = build_statement(
    DECODED_LOG,
    f"""
SELECT id, {CATEGORY_LIST}, applicant_text_features AS applicant_text, payloads_readable
FROM decoded""",
)

LATEST_PREDICTION = """
SELECT codigo_vaga, codigo_profissional, id, ts, predicted_probability, actual_outcome,
    count(*) OVER (PARTITION BY codigo_vaga, codigo_profissional) AS predictions
FROM prediction_logs
QUALIFY row_number() OVER (
    PARTITION BY codigo_vaga, codigo_profissional ORDER BY ts DESC, id DESC) = 1"""

APPLY_FEEDBACK = build_statement(FINAL_OUTCOMES, "SELECT * FROM settled")

FEEDBACK_VERDICTS = build_statement(
    FEEDBACK_CALLS,
    """
SELECT feedback_id,
    CASE WHEN codigo_vaga IS NULL OR codigo_profissional IS NULL OR was_hired IS NULL THEN 'invalid'
        WHEN prediction_id IS NULL THEN 'orphan'
        WHEN row_number() OVER (
            PARTITION BY prediction_id ORDER BY feedback_ts DESC, feedback_id DESC) = 1
            THEN 'applied'
        ELSE 'superseded' END AS verdict,
    prediction_id
FROM calls""",
)

FEEDBACK_COVERAGE = build_statement(
    FEEDBACK_CALLS,
    """
answers AS (
    SELECT prediction_id AS id, min(feedback_ts) AS first_call,
        count(DISTINCT was_hired) = 2 AS changed
    FROM calls GROUP BY prediction_id
)""",
    f"""
SELECT {time_bucket("ts", 3600)} AS hour_start, count(*) AS predictions, count(first_call) AS answered,
    count(*) FILTER (first_call < {tick("ts")}) AS answered_in_time,
    count(*) FILTER (changed) AS corrected,
    median((epoch_us(first_call) - epoch_us(ts)) / 1e6) AS median_delay_s,
    max((epoch_us(first_call) - epoch_us(ts)) / 1e6) AS max_delay_s
FROM prediction_logs LEFT JOIN answers USING (id) GROUP BY 1""",
)

TRAFFIC_SUMMARY = build_statement(
    FEEDBACK_CALLS,
    """
served AS (
    SELECT DISTINCT * FROM telemetry
    WHERE metric = 'http_request_duration_seconds' AND method = 'POST' AND status_code = '200'
)""",
    """
SELECT (SELECT count(*) FROM prediction_logs) AS predictions,
    (SELECT count(prediction_id) FROM calls WHERE was_hired) AS hired_feedback,
    (SELECT count(prediction_id) FROM calls WHERE NOT was_hired) AS not_hired_feedback,
    (SELECT avg(value) FROM served WHERE service = 'api' AND endpoint = '/predict')
        AS mean_predict_s,
    (SELECT avg(value) FROM served WHERE service = 'monitor' AND endpoint = '/feedback')
        AS mean_feedback_s""",
)
