"""The telemetry queries in DuckDB SQL."""

from shortlist.functions.histogram import BUCKET_BOUNDS
from shortlist.queries.shared_sql import safe_divide, build_statement, tick

EVENTS = f"""
distinct_events AS (
    SELECT DISTINCT event_id, ts, service, instance_name, kind, metric, value,
        coalesce(method, '') AS method, coalesce(endpoint, '') AS endpoint,
        coalesce(status_code, '') AS status_code, coalesce(feature_name, '') AS feature_name,
        {tick("ts")} AS tick
    FROM telemetry
)"""

_BOUNDS = f"""
bounds AS (
    SELECT upper, if(isinf(upper), '+Inf', upper::VARCHAR) AS le,
        lag(upper, 1, 0) OVER (ORDER BY upper) AS lower
    FROM unnest({list(BUCKET_BOUNDS)}::DOUBLE[] || ['infinity'::DOUBLE]) AS listed(upper)
)"""

_P95 = """
buckets AS (
    SELECT tick, lower, upper, count(*) AS readings, count(*) FILTER (value <= upper) AS reached,
        lag(reached, 1, 0) OVER (PARTITION BY tick ORDER BY upper) AS earlier,
        0.95::DOUBLE * readings AS wanted
    FROM distinct_events, bounds
    WHERE service = 'api' AND metric = 'prediction_duration_seconds' AND value IS NOT NULL
    GROUP BY tick, lower, upper
),
p95 AS (
    SELECT tick, readings,
        if(isinf(upper), lower, lower + (upper - lower) * (wanted - earlier) / (reached - earlier))
            AS p95_s
    FROM buckets WHERE earlier < wanted AND wanted <= reached
)"""


def _tick_series(table: str) -> str:
    return f"""(
    SELECT unnest(generate_series(min(tick), max(tick), INTERVAL 5 MINUTE)) AS tick FROM {table})"""


SERVICE_DASHBOARD = build_statement(
    EVENTS,
    _BOUNDS,
    _P95,
    f"""
api AS (
    SELECT *, ts >= tick - INTERVAL 1 MINUTE AS last_minute,
        metric = 'http_requests_total' AS request, endpoint = '/predict' AS scoring,
        metric = 'successful_predictions_total' AS success,
        metric = 'prediction_errors_total' AS failure,
        metric = 'http_request_duration_seconds' AS timing
    FROM distinct_events WHERE service = 'api'
),
versions AS (
    SELECT t.tick, last(value ORDER BY ts, event_id) AS model_version
    FROM {_tick_series("api")} t JOIN api ON ts < t.tick
    WHERE metric = 'model_version' AND value IS NOT NULL GROUP BY t.tick
)""",
    f"""
SELECT tick, model_version,
    (sum(count(*) FILTER (success)) OVER (ORDER BY tick))::BIGINT AS successes,
    (sum(count(*) FILTER (failure)) OVER (ORDER BY tick))::BIGINT AS errors,
    count(*) FILTER (success AND last_minute) AS successes_per_min,
    count(*) FILTER (failure AND last_minute) AS errors_per_min,
    count(*) FILTER (request AND last_minute) / 60 AS requests_per_s,
    count(*) FILTER (request AND last_minute AND scoring AND method = 'POST') / 60 AS predict_per_s,
    avg(value) FILTER (metric = 'prediction_duration_seconds') AS mean_prediction_s,
    p95_s AS p95_prediction_s,
    avg(value) FILTER (timing) AS mean_request_s,
    avg(value) FILTER (timing AND scoring AND method = 'POST') AS mean_predict_s,
    count(*) FILTER (request AND scoring AND status_code = '500') / 300 AS status_500_per_s,
    coalesce(100 * avg((status_code LIKE '5__')::INT) FILTER (request AND scoring), 0)
        AS error_percent
FROM {_tick_series("api")}
LEFT JOIN api USING (tick) LEFT JOIN versions USING (tick) LEFT JOIN p95 USING (tick)
GROUP BY tick, model_version, p95_s""",
)

REQUEST_COUNTERS = build_statement(
    EVENTS,
    f"""
SELECT *, (sum(increase) OVER (
    PARTITION BY service, instance_name, metric, method, endpoint, status_code ORDER BY tick
))::BIGINT AS total
FROM (
    SELECT service, instance_name, metric, method, endpoint, status_code, {tick("ts", 15)} AS tick,
        count(*) AS increase
    FROM distinct_events WHERE kind = 'counter' GROUP BY ALL
)""",
)

REQUEST_RATES = build_statement(
    EVENTS,
    f"""
SELECT service, metric, method, endpoint, status_code,
    {tick("ts", 15)} + to_seconds(15 * age) AS tick, count(*) AS per_minute,
    count(*) / 60 AS per_second
FROM distinct_events, range(4) AS ages(age) WHERE kind = 'counter' GROUP BY ALL""",
)

CUMULATIVE_HISTOGRAMS = build_statement(
    EVENTS,
    _BOUNDS,
    """
SELECT service, metric, method, endpoint, status_code, le,
    count(*) FILTER (value <= upper) AS bucket_count, count(*) AS total_count,
    sum(value) AS total_sum
FROM distinct_events, bounds WHERE kind = 'histogram' AND value IS NOT NULL GROUP BY ALL""",
)

LATEST_GAUGES = build_statement(
    EVENTS,
    "\nreadings AS (SELECT * FROM distinct_events WHERE kind = 'gauge' AND value IS NOT NULL)",
    f"""
SELECT service, metric, feature_name, t.tick, last(value ORDER BY ts, event_id) AS value,
    max(ts) AS set_at
FROM {_tick_series("readings")} t JOIN readings ON ts < t.tick GROUP BY ALL""",
)

MEAN_LATENCY = build_statement(
    EVENTS,
    """
SELECT tick, service, metric, endpoint, count(*) AS readings, avg(value) AS mean_s
FROM distinct_events
WHERE value IS NOT NULL AND metric IN (
    'http_request_duration_seconds', 'prediction_duration_seconds',
    'drift_calculation_duration_seconds')
GROUP BY ALL""",
)

LATENCY_P95 = build_statement(EVENTS, _BOUNDS, _P95, "SELECT * FROM p95")

SERVER_ERRORS = build_statement(
    EVENTS,
    """
watched AS (
    SELECT * FROM distinct_events
    WHERE metric = 'http_requests_total' AND endpoint IN ('/predict', '/feedback')
)""",
    f"""
SELECT tick, endpoint, count(event_id) AS requests,
    count(*) FILTER (status_code = '500') / 300 AS status_500_per_s,
    {safe_divide("100 * count(*) FILTER (status_code LIKE '5__')", "requests")} AS error_percent
FROM {_tick_series("watched")} CROSS JOIN (VALUES ('/predict'), ('/feedback')) AS listed(endpoint)
LEFT JOIN watched USING (tick, endpoint) GROUP BY tick, endpoint""",
)
