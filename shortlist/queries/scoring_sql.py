"""The scoring queries in DuckDB SQL."""

from shortlist.domain import APPLICANT, JOB, PairSide
from shortlist.queries.shared_sql import (
    SCORES,
    TRAINING_PAIRS,
    json_list,
    json_object,
    classification_metrics,
    payload_text,
    build_statement,
)


def _has_required_fields(value: str, side: PairSide) -> str:
    checks = " AND ".join(
        f"json_type({value}, '$.{name}') = 'VARCHAR'" for name in side.members
    )
    return f"coalesce({checks}, false)"


_CHECKED = f"""
checked AS (
    SELECT request_id, ts, body -> 'job' AS job, {json_list("body -> 'applicants'")} AS listed,
        len(list_filter(listed, lambda entry: NOT {_has_required_fields("entry", APPLICANT)}))::INT AS faulty,
        CASE WHEN body IS NULL THEN 'unreadable'
            WHEN NOT {_has_required_fields("job", JOB)} THEN 'bad_job'
            WHEN listed IS NULL THEN 'bad_list'
            WHEN faulty > 0 THEN 'bad_applicant' END AS reason
    FROM (SELECT DISTINCT request_id, ts, {json_object("body_json")} AS body FROM predict_requests)
)"""

REQUESTED_PAIRS = f"""{_CHECKED},
pairs AS (
    SELECT request_id || ':' || applicant_index AS pair_id, request_id, applicant_index, ts,
        {", ".join(f"job ->> '{name}' AS {name}" for name in JOB.members)},
        {", ".join(f"applicant ->> '{name}' AS {name}" for name in APPLICANT.members)},
        {payload_text("applicant", APPLICANT)} AS applicant_text_features,
        {payload_text("job", JOB)} AS job_text_features
    FROM (
        SELECT request_id, ts, job, unnest(listed) AS applicant,
            (generate_subscripts(listed, 1) - 1)::INT AS applicant_index
        FROM checked WHERE reason IS NULL
    )
)"""

SCORE_PAIRS = build_statement(
    TRAINING_PAIRS,
    SCORES,
    "SELECT pair_id, probability, (probability >= 0.7)::INT AS predicted FROM served",
)

EXPLAIN_SCORES = build_statement(
    TRAINING_PAIRS,
    SCORES,
    """
SELECT pair_id, row_number() OVER (
        PARTITION BY pair_id ORDER BY round(abs(coefficient * value), 9) DESC, block, feature
    )::INT AS rank,
    block, feature, coefficient * value AS contribution
FROM feature_values
WHERE model_version = '2.0' AND block != 'intercept' AND coefficient * value != 0
QUALIFY rank <= 5""",
)

COMPARE_MODEL_VERSIONS = build_statement(
    TRAINING_PAIRS,
    SCORES,
    classification_metrics(
        """SELECT model_version, round(probability, 9) AS score, contratado = 1 AS outcome
        FROM scores JOIN pairs USING (pair_id)""",
        "model_version",
    ),
    """
SELECT model_version, coalesce(labelled, 0) AS pairs, coalesce(selected, 0) AS predicted_hires,
    coalesce("precision", 0) AS "precision", coalesce(recall, 0) AS recall, coalesce(f1, 0) AS f1,
    roc_auc
FROM (SELECT DISTINCT model_version FROM model_features) LEFT JOIN measures USING (model_version)
""",
)

VALIDATE_REQUESTS = build_statement(
    _CHECKED,
    """
SELECT request_id, reason IS NULL AS valid, reason, len(listed)::INT AS applicants,
    faulty AS bad_applicants
FROM checked""",
)

FLATTEN_REQUESTS = build_statement(
    REQUESTED_PAIRS,
    "SELECT * EXCLUDE (pair_id, applicant_text_features, job_text_features) FROM pairs",
)

RANK_REQUESTS = build_statement(
    REQUESTED_PAIRS,
    SCORES,
    """
SELECT request_id, applicant_index, codigo_vaga, codigo_profissional, probability,
    row_number() OVER (
        PARTITION BY request_id ORDER BY round(probability, 9) DESC, applicant_index
    )::INT AS rank
FROM served""",
)
