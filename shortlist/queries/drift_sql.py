"""The drift queries in DuckDB SQL."""

from shortlist.domain import SIDES, PairSide
from shortlist.queries.shared_sql import (
    FEEDBACK_CALLS,
    CURRENT_RECORDS,
    DECODED_LOG,
    FEATURE_VALUES,
    LOGGED_PAIRS,
    PROFILES,
    SCORES,
    TOKEN_CTES,
    unpivot_categories,
    collapse_whitespace,
    day,
    json_object,
    classification_metrics,
    outcomes_cte,
    build_statement,
    tick,
)

_WINDOWS = f"""
windowed AS (
    SELECT id, {tick("ts")} + to_minutes(5 * age) AS tick, age = 0 AS recent
    FROM prediction_logs, range(3) AS ages(age)
),
sizes AS (
    SELECT tick, count(*) FILTER (recent) AS recent_rows,
        count(*) FILTER (NOT recent) AS baseline_rows
    FROM windowed GROUP BY tick
),
evaluated AS (
    SELECT * FROM windowed JOIN sizes USING (tick) WHERE recent_rows * baseline_rows > 0
)"""

_SHARES = f"""
shares AS (
    SELECT tick, category, category_value,
        count(*) FILTER (recent) / any_value(recent_rows) AS recent_share,
        count(*) FILTER (NOT recent) / any_value(baseline_rows) AS baseline_share,
        row_number() OVER (
            PARTITION BY tick, category
            ORDER BY count(*) FILTER (NOT recent) DESC, min((ts, id)) FILTER (NOT recent)
        ) = 1 AS is_baseline_mode
    FROM evaluated JOIN {unpivot_categories("decoded", "id", "ts")} USING (id)
    GROUP BY tick, category, category_value
)"""


def _skill_shares_cte(skills: str) -> str:
    return f"""
skill_shares AS (
    SELECT tick, skill, avg(has) FILTER (recent) AS recent_share,
        avg(has) FILTER (NOT recent) AS baseline_share, abs(recent_share - baseline_share) AS drift
    FROM evaluated JOIN (
        SELECT id, skill, contains(lower(applicant_text_features), skill)::INT AS has
        FROM decoded, ({skills}) AS listed(skill)
    ) USING (id)
    GROUP BY tick, skill
)"""


def _quality_cte(name: str, feedback_filter: str) -> str:
    recent_outcomes_sql = """SELECT tick, predicted_probability AS score, actual_outcome AS outcome
        FROM evaluated JOIN counted USING (id) WHERE recent"""
    metrics_sql = build_statement(
        outcomes_cte("counted", feedback_filter),
        classification_metrics(recent_outcomes_sql, "tick"),
        """
SELECT tick,
    unnest(['model_f1_score', 'model_accuracy_score', 'model_precision_score',
        'model_recall_score', 'concept_drift_f1_drop']) AS metric_name,
    unnest([f1, accuracy, "precision", recall, 0.47 - f1]) AS metric_value
FROM measures WHERE telling""",
    )
    return f"\n{name} AS ({metrics_sql})"


_TIMELY = _quality_cte("timely", f"feedback_ts < {tick('prediction_ts')}")

_DRIFT_INPUTS = (
    DECODED_LOG,
    FEEDBACK_CALLS,
    _WINDOWS,
    _SHARES,
    _skill_shares_cte("SELECT 'python'"),
)

_DRIFT_ROWS = """
SELECT tick, 'data_drift_' || category AS metric_name,
    abs(recent_share - baseline_share) AS metric_value, category AS feature_name
FROM shares WHERE is_baseline_mode
UNION ALL SELECT tick, 'data_drift_skill_python', drift, 'skill_python' FROM skill_shares
UNION ALL SELECT *, NULL FROM timely"""

MONITOR_DRIFT = build_statement(*_DRIFT_INPUTS, _TIMELY, _DRIFT_ROWS)

DATA_DRIFT = f"SELECT * FROM ({MONITOR_DRIFT}) WHERE feature_name IS NOT NULL"

CONCEPT_DRIFT = build_statement(
    FEEDBACK_CALLS,
    _WINDOWS,
    outcomes_cte("counted", f"feedback_ts < {tick('prediction_ts')}"),
    """
recent_outcomes AS (
    SELECT tick, predicted_probability AS score, actual_outcome AS outcome, feedback_id
    FROM evaluated JOIN counted USING (id) WHERE recent
)""",
    classification_metrics("FROM recent_outcomes", "tick"),
    """
SELECT counts.*, accuracy, "precision", recall, f1, 0.47 - f1 AS f1_drop
FROM (
    SELECT tick, count(*) AS predictions, count(feedback_id) AS answered, count(outcome) AS labelled
    FROM recent_outcomes GROUP BY tick
) counts
LEFT JOIN (FROM measures WHERE telling) USING (tick)""",
)

SCORE_DRIFT = build_statement(
    _WINDOWS,
    """
gaps AS (
    SELECT tick, recent, recent_rows, baseline_rows, predicted_probability AS score,
        abs(sum(recent::INT) OVER up_to / recent_rows
            - sum((NOT recent)::INT) OVER up_to / baseline_rows) AS gap
    FROM evaluated JOIN prediction_logs USING (id)
    WINDOW up_to AS (PARTITION BY tick ORDER BY predicted_probability)
),
distances AS (
    SELECT tick, recent_rows, baseline_rows, avg(score) FILTER (recent) AS recent_mean,
        avg(score) FILTER (NOT recent) AS baseline_mean, max(gap) AS ks_distance
    FROM gaps GROUP BY ALL
)""",
    """
SELECT * EXCLUDE (x), if(x < 0.1, 1, greatest(1e-12,
    2 * list_sum([(k % 2 * 2 - 1) * exp(-2 * k * k * x * x) FOR k IN range(1, 100)]))) AS p_value
FROM (
    SELECT *, ks_distance * sqrt(recent_rows * baseline_rows / (recent_rows + baseline_rows)) AS x
    FROM distances
)""",
)

SCORE_SHIFT_DRIVERS = build_statement(
    DECODED_LOG,
    f"""
pairs AS (SELECT id AS pair_id, {day("ts")} AS used_on, * FROM decoded WHERE payloads_readable),
known AS (FROM model_features WHERE model_version = '2.0' AND block != 'intercept')""",
    TOKEN_CTES,
    FEATURE_VALUES,
    """
daily AS (
    SELECT used_on AS "day", lag(used_on) OVER (ORDER BY used_on) AS baseline_day, count(*) AS used
    FROM pairs GROUP BY used_on
),
means AS (
    SELECT used_on, block, feature, coefficient, sum(value) / any_value(used) AS mean
    FROM feature_values JOIN pairs USING (pair_id) JOIN daily ON used_on = "day" GROUP BY ALL
)""",
    """
SELECT "day", baseline_day, block, feature, sum(if(used_on = "day", mean, 0)) AS mean_value,
    sum(if(used_on = "day", 0, mean)) AS baseline_mean,
    coefficient * (mean_value - baseline_mean) AS contribution
FROM daily JOIN means ON used_on IN ("day", baseline_day) WHERE baseline_day IS NOT NULL
GROUP BY "day", baseline_day, block, feature, coefficient""",
)

DELAYED_LABEL_DRIFT = build_statement(
    *_DRIFT_INPUTS,
    _quality_cte(
        "timely", f"feedback_ts < {tick('prediction_ts')} + INTERVAL 60 MINUTE"
    ),
    _DRIFT_ROWS,
)

RESTATE_QUALITY_METRICS = build_statement(
    FEEDBACK_CALLS,
    _WINDOWS,
    _TIMELY,
    _quality_cte("restated", "true"),
    """
SELECT tick, metric_name, timely.metric_value AS old_value, restated.metric_value AS new_value,
    CASE WHEN old_value IS NULL THEN 'inserted' WHEN new_value IS NULL THEN 'deleted'
        WHEN abs(new_value - old_value) > 1e-9 THEN 'updated' ELSE 'kept' END AS action
FROM timely FULL JOIN restated USING (tick, metric_name)""",
)

DRIFT_WINDOWS = build_statement(
    _WINDOWS,
    """
SELECT tick, coalesce(recent_rows, 0) AS recent_rows, coalesce(baseline_rows, 0) AS baseline_rows,
    coalesce(recent_rows * baseline_rows > 0, false) AS evaluated
FROM (SELECT unnest(generate_series(min(tick), max(tick), INTERVAL 5 MINUTE)) AS tick FROM sizes)
LEFT JOIN sizes USING (tick)""",
)

CATEGORY_SHARES = build_statement(
    DECODED_LOG, _WINDOWS, _SHARES, "SELECT * FROM shares"
)

SKILL_DRIFT = build_statement(
    DECODED_LOG,
    _WINDOWS,
    _skill_shares_cte("SELECT term FROM word_lists WHERE list_name = 'skill'"),
    "SELECT * FROM skill_shares",
)

QUALITY_DROP_EPISODES = build_statement(
    FEEDBACK_CALLS,
    _WINDOWS,
    _TIMELY,
    """
bad AS (
    SELECT *, lag(tick) OVER (ORDER BY tick) IS DISTINCT FROM tick - INTERVAL 5 MINUTE AS opens
    FROM timely WHERE metric_name = 'concept_drift_f1_drop' AND metric_value > 1e-9
)""",
    """
SELECT min(tick) AS first_tick, max(tick) AS last_tick, count(*) AS ticks,
    max(metric_value) AS max_drop, avg(metric_value) AS mean_drop
FROM (SELECT *, sum(opens::INT) OVER (ORDER BY tick) AS episode FROM bad) GROUP BY episode""",
)

TRAINING_SERVING_DRIFT = build_statement(
    DECODED_LOG,
    f"""
trained AS (
    SELECT category, category_value, count(*) / (SELECT count(*) FROM training_pairs) AS share
    FROM {unpivot_categories("training_pairs")} GROUP BY 1, 2
),
logged AS (
    SELECT "day", category, category_value,
        count(*) / sum(count(*)) OVER (PARTITION BY "day", category) AS share
    FROM {unpivot_categories("decoded", f'{day("ts")} AS "day"')} GROUP BY 1, 2, 3
),
compared AS (
    SELECT "day", category, category_value, coalesce(t.share, 0) AS training,
        coalesce(logged.share, 0) AS serving
    FROM (FROM trained, (SELECT DISTINCT "day" FROM logged)) t
    FULL JOIN logged USING ("day", category, category_value)
)""",
    """
SELECT "day", category,
    first(category_value ORDER BY training DESC, category_value) FILTER (training > 0)
        AS training_mode,
    first(abs(training - serving) ORDER BY training DESC, category_value) FILTER (training > 0)
        AS mode_drift,
    if(training_mode IS NULL, 1, sum(abs(training - serving)) / 2) AS total_variation,
    sum(if(training = 0, serving, 0)) AS unseen_share
FROM compared GROUP BY 1, 2""",
)

VOCABULARY_COVERAGE = build_statement(
    LOGGED_PAIRS,
    TOKEN_CTES,
    """
per_text AS (
    SELECT pair_id, side, v.model_version, coalesce(sum(mentions), 0) AS length,
        coalesce(sum(mentions) FILTER (feature IS NULL), 0) AS strange
    FROM texts CROSS JOIN (SELECT DISTINCT model_version FROM model_features) v
    LEFT JOIN term_counts USING (pair_id, side)
    LEFT JOIN model_features m
        ON m.model_version = v.model_version AND block = side || '_term' AND feature = term
    GROUP BY ALL
)""",
    f"""
SELECT {day("ts")} AS "day", model_version, side, sum(length)::BIGINT AS tokens,
    sum(strange)::BIGINT AS unknown_tokens, sum(strange) / nullif(sum(length), 0) AS unknown_share,
    count(*) FILTER (length = strange) AS blind_rows
FROM per_text JOIN pairs USING (pair_id) GROUP BY 1, 2, 3""",
)

FREQUENT_UNKNOWN_TERMS = build_statement(
    LOGGED_PAIRS,
    TOKEN_CTES,
    """
SELECT side, term, sum(mentions)::BIGINT AS estimated_count
FROM term_counts
ANTI JOIN (SELECT * FROM model_features WHERE model_version = '2.0')
    ON block = side || '_term' AND feature = term
GROUP BY side, term
QUALIFY 1000 * sum(mentions) >= sum(sum(mentions)) OVER (PARTITION BY side)""",
)

RESCORE_LOG = build_statement(
    LOGGED_PAIRS,
    SCORES,
    """
SELECT id, predicted_probability AS old_probability,
    if(payloads_readable, probability, NULL) AS new_probability,
    CASE WHEN NOT payloads_readable THEN 'unreadable'
        WHEN (new_probability >= 0.7) = (old_probability >= 0.7) THEN 'same'
        WHEN new_probability >= 0.7 THEN 'promoted' ELSE 'demoted' END AS change
FROM served""",
)


def _input_comparison_sql(side: PairSide, column: str) -> str:
    is_text = column == side.text
    logged_expr = (
        collapse_whitespace(f"decoded.{column}") if is_text else f"decoded.{column}"
    )
    return f"""
    SELECT decoded.ts, '{f"{side.name}_text" if is_text else column}' AS input_name,
        CASE WHEN ({json_object(side.payload)}) IS NULL THEN 'unreadable'
            WHEN exported.{side.code} IS NULL THEN 'unknown'
            WHEN {logged_expr} != coalesce(exported.{column}, '') THEN 'different'
            ELSE 'equal' END AS finding
    FROM prediction_logs JOIN decoded USING (id)
    LEFT JOIN known_{side.name}s exported ON exported.{side.code} = prediction_logs.{side.code}"""


_ALL_FINDINGS = [
    _input_comparison_sql(side, name)
    for side in SIDES
    for name in (side.text, *side.categories)
]

RECONCILE_LOGGED_INPUTS = build_statement(
    DECODED_LOG,
    CURRENT_RECORDS,
    PROFILES,
    f"""
known_applicants AS (SELECT * FROM applicant_profiles),
known_jobs AS (SELECT * FROM job_profiles WHERE is_vacancy),
findings AS ({" UNION ALL ".join(_ALL_FINDINGS)})""",
    f"""
SELECT {day("ts")} AS "day", input_name,
    count(*) FILTER (finding = 'unreadable') AS unreadable_rows,
    count(*) FILTER (finding = 'unknown') AS unknown_rows,
    count(*) FILTER (finding = 'different') AS different_rows,
    count(*) FILTER (finding = 'equal') AS equal_rows,
    different_rows / nullif(different_rows + equal_rows, 0) AS different_share
FROM findings GROUP BY 1, 2""",
)
