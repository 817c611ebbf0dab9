"""The evaluation queries in DuckDB SQL."""

from shortlist.queries.shared_sql import (
    DECODED_LOG,
    FINAL_OUTCOMES,
    time_bucket,
    unpivot_categories,
    day,
    classification_metrics,
    safe_divide,
    build_statement,
)

_SCORE_AND_OUTCOME = "predicted_probability AS score, actual_outcome AS outcome"


def _curve_cte(log: str) -> str:
    return f"""
curve AS (
    SELECT DISTINCT predicted_probability AS threshold, count(*) OVER above AS selected,
        count(*) FILTER (actual_outcome) OVER above AS hits,
        count(*) FILTER (actual_outcome) OVER () AS hires
    FROM {log} WHERE actual_outcome IS NOT NULL
    WINDOW above AS (ORDER BY predicted_probability DESC)
)"""


CLASSIFICATION_REPORT = build_statement(
    f"""
labelled AS (
    SELECT actual_outcome::INT AS truth, (predicted_probability >= 0.7)::INT AS guess
    FROM prediction_logs WHERE actual_outcome IS NOT NULL
),
classes AS (
    SELECT class, count(*) FILTER (truth = class) AS support,
        count(*) FILTER (guess = class) AS guessed, count(*) FILTER (truth = guess) AS correct,
        {safe_divide("correct", "guessed")} AS p, {safe_divide("correct", "support")} AS r,
        {safe_divide("2 * p * r", "p + r")} AS f
    FROM labelled, (VALUES (0), (1)) AS listed(class) WHERE class IN (truth, guess) GROUP BY class
),
lines(line, "precision", recall, f1, support) AS (
    SELECT class::VARCHAR, p, r, f, support FROM classes
    UNION ALL SELECT 'accuracy', NULL, NULL, sum(correct) / sum(support), sum(support) FROM classes
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support) FROM classes
    UNION ALL SELECT 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
        weighted_avg(f, support), sum(support) FROM classes
)""",
    "SELECT * REPLACE (support::BIGINT AS support) FROM lines WHERE support IS NOT NULL",
)

ROC_AUC = build_statement(
    classification_metrics(f"SELECT {_SCORE_AND_OUTCOME} FROM prediction_logs"),
    "SELECT hires AS positives, labelled - hires AS negatives, roc_auc FROM measures",
)

PR_CURVE = build_statement(
    _curve_cte("prediction_logs"),
    """
SELECT threshold, hits / selected AS "precision", if(hires = 0, 1, hits / hires) AS recall
FROM curve
UNION ALL SELECT NULL, 1, 0 WHERE EXISTS (FROM curve)""",
)

PR_AUC = build_statement(
    _curve_cte("prediction_logs"),
    """
SELECT count(*) AS thresholds, sum(area) AS pr_auc FROM (
    SELECT (hits - lag(hits, 1, 0) OVER falling) / nullif(hires, 0)
        * (hits / selected + lag(hits / selected, 1, 1) OVER falling) / 2 AS area
    FROM curve WINDOW falling AS (ORDER BY threshold DESC)
)""",
)

BEST_THRESHOLD = build_statement(
    FINAL_OUTCOMES,
    _curve_cte("settled"),
    f"""
SELECT choice, threshold, selected, hits, {safe_divide("hits", "selected")} AS "precision",
    {safe_divide("hits", "hires")} AS recall, {safe_divide("2 * hits", "selected + hires")} AS f1
FROM (
    (SELECT 'best' AS choice, * FROM curve
        ORDER BY 2 * hits / (selected + hires) DESC, threshold DESC LIMIT 1)
    UNION ALL
    SELECT 'current', 0.7, count(*) FILTER (predicted_probability >= 0.7),
        count(*) FILTER (predicted_probability >= 0.7 AND actual_outcome),
        count(*) FILTER (actual_outcome)
    FROM settled WHERE actual_outcome IS NOT NULL HAVING count(*) > 0
)""",
)

CALIBRATION_TABLE = build_statement(
    FINAL_OUTCOMES,
    f"""
SELECT {day("ts")} AS "day", least(floor(10 * predicted_probability), 9)::INT AS band,
    count(*) AS predictions, count(actual_outcome) AS labelled,
    avg(predicted_probability) FILTER (actual_outcome IS NOT NULL) AS mean_probability,
    avg(actual_outcome::INT) AS hire_rate
FROM settled GROUP BY 1, 2""",
)

RANKING_QUALITY = build_statement(
    FINAL_OUTCOMES,
    """
newest AS (
    SELECT *, coalesce(actual_outcome, false) AS hired FROM settled
    QUALIFY row_number() OVER (
        PARTITION BY codigo_vaga, codigo_profissional ORDER BY ts DESC, id DESC) = 1
),
ranked AS (
    SELECT codigo_vaga, hired, row_number() OVER in_job AS rank,
        count(*) FILTER (hired) OVER in_job AS hires_so_far
    FROM newest
    WINDOW in_job AS (
        PARTITION BY codigo_vaga ORDER BY predicted_probability DESC, codigo_profissional)
)""",
    """
SELECT codigo_vaga, count(*) AS applicants, count(*) FILTER (hired) AS hires,
    count(*) FILTER (hired AND rank <= 5) AS hires_in_top_5,
    min(rank) FILTER (hired) AS first_hire_rank,
    avg(hires_so_far / rank) FILTER (hired) AS average_precision
FROM ranked GROUP BY codigo_vaga""",
)

SEGMENT_QUALITY = build_statement(
    FINAL_OUTCOMES,
    DECODED_LOG,
    classification_metrics(
        f"""SELECT category, category_value, {_SCORE_AND_OUTCOME}
        FROM settled JOIN {unpivot_categories("decoded", "id")} USING (id)""",
        "category",
        "category_value",
    ),
    """
SELECT category, category_value, labelled, hires, "precision", recall, f1, roc_auc FROM measures""",
)

SETTLED_QUALITY = build_statement(
    FINAL_OUTCOMES,
    classification_metrics(
        f"SELECT {time_bucket('ts', 3600)} AS hour_start, {_SCORE_AND_OUTCOME} FROM settled",
        "hour_start",
    ),
    """
SELECT hour_start, labelled, hits AS true_positives, selected - hits AS false_positives,
    hires - hits AS false_negatives, if(telling, accuracy, NULL) AS accuracy,
    if(telling, "precision", NULL) AS "precision", if(telling, recall, NULL) AS recall,
    if(telling, f1, NULL) AS f1, if(telling, 0.47 - f1, NULL) AS f1_drop
FROM measures""",
)
