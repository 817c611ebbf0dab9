"""DuckDB SQL for the final output of the streaming jobs that have no equivalent batch query."""

from shortlist.functions.histogram import BUCKET_BOUNDS
from shortlist.queries.scoring_sql import REQUESTED_PAIRS
from shortlist.queries.shared_sql import (
    SCORES,
    time_bucket,
    safe_divide,
    build_statement,
)
from shortlist.queries.telemetry_sql import EVENTS

MODEL_ROLLOVER = build_statement(
    REQUESTED_PAIRS,
    SCORES,
    """
SELECT request_id, applicant_index, model_version, probability
FROM pairs JOIN scores USING (pair_id)
WHERE model_version = if(ts < TIMESTAMPTZ '2025-03-11 16:00:00+00', '1.0', '2.0')""",
)

SERVICE_METRICS = build_statement(
    EVENTS,
    f"""
SELECT {time_bucket("ts", 60)} AS minute_start, service, endpoint,
    count(*) FILTER (request) AS requests, requests / 60 AS per_second,
    {safe_divide("100 * count(*) FILTER (request AND status_code LIKE '5__')", "requests")}
        AS error_percent,
    avg(value) FILTER (NOT request) AS mean_s
FROM (SELECT *, metric = 'http_requests_total' AS request FROM distinct_events)
WHERE request OR metric = 'http_request_duration_seconds' AND value IS NOT NULL
GROUP BY 1, 2, 3""",
)

METRIC_TOTALS = build_statement(
    EVENTS,
    f"""
SELECT service, instance_name, kind, metric, method, endpoint, status_code, le,
    count(*) FILTER (kind = 'counter' OR value <= TRY_CAST(le AS DOUBLE) OR le = '+Inf') AS events,
    sum(value) FILTER (kind = 'histogram') AS total_sum
FROM (
    SELECT *, unnest(if(kind = 'counter', [''], {[*map(str, BUCKET_BOUNDS), "+Inf"]})) AS le
    FROM distinct_events WHERE kind = 'counter' OR kind = 'histogram' AND value IS NOT NULL
)
GROUP BY ALL""",
)

CURRENT_GAUGES = build_statement(
    EVENTS,
    """
SELECT service, instance_name, metric, feature_name, value, ts AS set_at, event_id
FROM distinct_events WHERE kind = 'gauge' AND value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY service, instance_name, metric, feature_name ORDER BY ts DESC, event_id DESC
) = 1""",
)
