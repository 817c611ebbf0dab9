"""Shared common table expressions (CTEs) and SQL helpers for building the DuckDB queries.

The statements favour readability over performance: they use cross joins and unpartitioned windows
that the Spark code must avoid. Each input table must be registered as a view with the same name.
"""

from shortlist.domain import (
    APPLICANT,
    CATEGORICAL_COLUMNS,
    EXPORT_FIELD_NAMES,
    JOB,
    PairSide,
)


def build_statement(*parts: str) -> str:
    """Combine CTEs and a final SELECT into one statement."""
    *ctes, final_select = parts
    return f"WITH {','.join(ctes)}\n{final_select}"


def time_bucket(column: str, seconds: int, later: int = 0) -> str:
    """Return SQL for a timestamp's epoch-aligned bucket start, offset by ``later`` buckets."""
    bucket_us = seconds * 1_000_000
    return (
        f"make_timestamptz((epoch_us({column}) // {bucket_us} + {later}) * {bucket_us})"
    )


def tick(column: str, seconds: int = 300) -> str:
    """Return SQL for the first tick (bucket boundary) strictly after a timestamp."""
    return time_bucket(column, seconds, later=1)


def day(column: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({column})) AS DATE)"


def json_object(text: str) -> str:
    """Return SQL that parses text as a JSON object, or yields NULL if it is not a valid one."""
    return f"CASE WHEN json_type(TRY_CAST({text} AS JSON)) = 'OBJECT' THEN {text}::JSON END"


def json_list(value: str) -> str:
    """Return SQL that extracts the elements of a JSON array, or yields NULL for any other value."""
    return (
        f"CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]') END"
    )


def concat_with_spaces(*expressions: str) -> str:
    """Return SQL that concatenates string expressions with spaces, treating NULL as ''."""
    return " || ' ' || ".join(f"coalesce({expr}, '')" for expr in expressions)


def payload_text(payload: str, side: PairSide) -> str:
    """Return SQL that concatenates the text fields of an applicant or job JSON payload."""
    return concat_with_spaces(
        *[f"{payload} ->> '{field}'" for field in side.text_members]
    )


def word_list_subquery(list_name: str) -> str:
    """Return a subquery that selects the terms of a word list."""
    return f"(SELECT term FROM word_lists WHERE list_name = '{list_name}')"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 when the denominator is 0."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)::DOUBLE"


def _field_with_fallback(name: str, primary_section: str, fallback_section: str) -> str:
    field = EXPORT_FIELD_NAMES.get(name, name)
    path = f"""'$.{primary_section}."{field}"'"""
    fallback_path = f"""'$.{fallback_section}."{field}"'"""
    return f"if(json_exists(record, {path}), record ->> {path}, record ->> {fallback_path})"


def applicant_field(name: str) -> str:
    """Return SQL that extracts an applicant field from the ``record`` column."""
    return _field_with_fallback(name, "informacoes_pessoais", "infos_basicas")


def job_field(name: str) -> str:
    """Return SQL that extracts a job field from the ``record`` column."""
    return _field_with_fallback(name, "perfil_vaga", "informacoes_basicas")


def collapse_whitespace(text: str) -> str:
    """Return SQL that collapses each run of whitespace to one space and trims the result."""
    return (
        rf"trim(regexp_replace({text}, '[\t-\r\x1c-\x1f\x85\p{{Z}}]+', ' ', 'g'), ' ')"
    )


def _current_records_cte(table: str, key_column: str) -> str:
    return f"""
current_{table} AS (
    SELECT {key_column}, record FROM (SELECT *, {json_object("record_json")} AS record FROM {table})
    WHERE record IS NOT NULL
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY {key_column})
)"""


def _logged_category(name: str) -> str:
    aliases = dict.fromkeys((EXPORT_FIELD_NAMES.get(name, name), name))
    lookups = [
        f"{side} ->> '{field}'" for side in ("applicant", "job") for field in aliases
    ]
    return f"coalesce({', '.join(lookups)}, '') AS {name}"


CATEGORY_LIST = ", ".join(CATEGORICAL_COLUMNS)

HISTORY_TEXT = f"""coalesce(array_to_string(list_transform(
    {json_list("record -> 'historico_profissional'")},
    lambda post: coalesce(post ->> 'descricao_atividades', '')), ' '), '')"""

CURRENT_RECORDS = ",".join(
    [
        _current_records_cte("applicants", APPLICANT.code),
        _current_records_cte("vacancies", JOB.code),
        _current_records_cte("prospects", JOB.code),
    ]
)

CANDIDACIES = f"""
candidacies AS (
    SELECT *, candidacy ->> 'codigo' AS codigo_profissional,
        candidacy ->> 'situacao_candidado' AS status,
        coalesce(status IN {word_list_subquery("hired_status")}, false) AS hired,
        coalesce(status IN {word_list_subquery("excluded_status")}, false) AS excluded
    FROM (
        SELECT codigo_vaga, title, modality, unnest(elements) AS candidacy,
            (generate_subscripts(elements, 1) - 1)::INT AS list_position
        FROM (
            SELECT codigo_vaga, {json_list("record -> 'prospects'")} AS elements,
                if(json_exists(record, '$.titulo'), record ->> 'titulo', '') AS title,
                if(json_exists(record, '$.modalidade'), record ->> 'modalidade', '') AS modality
            FROM current_prospects
        )
    )
)"""

PROFILES = f"""
applicant_profiles AS (
    SELECT codigo_profissional, {applicant_field("local")} AS local,
        {applicant_field("objetivo_profissional")} AS goal,
        {collapse_whitespace(concat_with_spaces("goal", HISTORY_TEXT, "record ->> 'cv'"))} AS applicant_text_features
    FROM current_applicants
),
job_profiles AS (
    SELECT codigo_vaga, record IS NOT NULL AS is_vacancy,
        {", ".join(f"{job_field(name)} AS {name}" for name in JOB.categories)},
        {collapse_whitespace(concat_with_spaces("title", *map(job_field, JOB.text_members[1:])))} AS job_text_features
    FROM current_vacancies
    FULL JOIN (SELECT codigo_vaga, record ->> 'titulo' AS title FROM current_prospects)
        USING (codigo_vaga)
)"""

TRAINING_PAIRS = "\npairs AS (SELECT * FROM training_pairs)"

# Requires a `pairs` CTE with pair_id, both text feature columns and the categorical columns.
TOKEN_CTES = rf"""
texts AS (
    SELECT pair_id, 'applicant' AS side, lower(coalesce(applicant_text_features, '')) AS text
    FROM pairs
    UNION ALL SELECT pair_id, 'job', lower(coalesce(job_text_features, '')) FROM pairs
),
term_counts AS (
    SELECT pair_id, side, term, count(*) AS mentions
    FROM (
        SELECT pair_id, side, unnest(regexp_extract_all(text, '[\p{{L}}\p{{N}}_]{{2,}}')) AS term
        FROM texts
    )
    WHERE term NOT IN {word_list_subquery("stop_word")}
    GROUP BY ALL
),
skills AS (
    SELECT pair_id, side, term AS skill FROM texts, word_lists
    WHERE list_name = 'skill' AND contains(text, term)
),
shared_skills AS (
    SELECT pair_id, count(*) - count(DISTINCT skill) AS shared FROM skills GROUP BY pair_id
)"""


def unpivot_categories(table: str, *id_columns: str) -> str:
    """Return a subquery that unpivots the categorical columns, keeping ``id_columns``."""
    quoted_names = ", ".join(f"'{name}'" for name in CATEGORICAL_COLUMNS)
    return f"""(
        SELECT {"".join(f"{column}, " for column in id_columns)}unnest([{quoted_names}]) AS category,
            coalesce(unnest([{CATEGORY_LIST}]), '') AS category_value
        FROM {table})"""


# Requires TOKEN_CTES and a `known` CTE with each feature's model_version, block, feature and idf.
FEATURE_VALUES = f"""
feature_values AS (
    SELECT pair_id, known.*, mentions * idf
        / sqrt(sum((mentions * idf) ** 2) OVER (PARTITION BY pair_id, model_version, side)) AS value
    FROM term_counts JOIN known ON block = side || '_term' AND feature = term
    UNION ALL
    SELECT pair_id, known.*, 1 FROM {unpivot_categories("pairs", "pair_id")}
    JOIN known ON block = 'category' AND feature = category || '_' || category_value
    UNION ALL
    SELECT pair_id, known.*, 1 FROM skills
    JOIN known ON block = if(side = 'job', 'job_requires', 'applicant_has') AND feature = skill
    UNION ALL
    SELECT pair_id, known.*, shared FROM shared_skills, known WHERE block = 'overlap' AND shared > 0
    UNION ALL
    SELECT pair_id, known.*, 1 FROM pairs, known WHERE block = 'intercept'
)"""

# Requires a `pairs` CTE. Defines `scores` for every saved model and `served` for the serving model.
SCORES = ",".join(
    [
        TOKEN_CTES,
        "\nknown AS (SELECT * FROM model_features)",
        FEATURE_VALUES,
        """
scores AS (
    SELECT pair_id, model_version, 1 / (1 + exp(-sum(coefficient * value))) AS probability
    FROM feature_values GROUP BY ALL
),
served AS (SELECT * FROM pairs JOIN scores USING (pair_id) WHERE model_version = '2.0')""",
    ]
)

DECODED_LOG = f"""
decoded AS (
    SELECT id, ts, predicted_probability, {", ".join(map(_logged_category, CATEGORICAL_COLUMNS))},
        {payload_text("applicant", APPLICANT)} AS applicant_text_features,
        {payload_text("job", JOB)} AS job_text_features,
        applicant IS NOT NULL AND job IS NOT NULL AS payloads_readable
    FROM (
        SELECT *, {json_object(APPLICANT.payload)} AS applicant, {json_object(JOB.payload)} AS job
        FROM prediction_logs
    )
)"""

LOGGED_PAIRS = f"{DECODED_LOG},\npairs AS (SELECT id AS pair_id, * FROM decoded)"

FEEDBACK_CALLS = """
calls AS (
    SELECT f.*, p.id AS prediction_id, p.ts AS prediction_ts
    FROM (SELECT DISTINCT * FROM hire_feedback) f
    LEFT JOIN prediction_logs p
        ON p.codigo_vaga = f.codigo_vaga AND p.codigo_profissional = f.codigo_profissional
        AND p.ts <= if(f.was_hired IS NULL, NULL, f.feedback_ts)
    QUALIFY row_number() OVER (PARTITION BY feedback_id ORDER BY p.ts DESC, p.id DESC) = 1
)"""


def outcomes_cte(name: str, feedback_filter: str = "true") -> str:
    """Return a CTE that applies each prediction's latest feedback matching ``feedback_filter``.

    Requires FEEDBACK_CALLS.
    """
    return f"""
{name} AS (
    SELECT id, ts, p.codigo_vaga, p.codigo_profissional, predicted_probability,
        coalesce(was_hired, actual_outcome) AS actual_outcome, feedback_id
    FROM prediction_logs p
    LEFT JOIN (SELECT * FROM calls WHERE {feedback_filter}) ON prediction_id = id
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY feedback_ts DESC, feedback_id DESC) = 1
)"""


FINAL_OUTCOMES = f"{FEEDBACK_CALLS},{outcomes_cte('settled')}"


def classification_metrics(source_query: str, *group_columns: str) -> str:
    """Return a CTE with counts, classification metrics and ROC AUC per group.

    ``source_query`` must provide ``score`` and ``outcome`` columns.
    """
    keys = "".join(f"{column}, " for column in group_columns)
    return f"""
measures AS (
    SELECT {keys}count(*) AS labelled, count(*) FILTER (outcome) AS hires,
        count(*) FILTER (score >= 0.7) AS selected,
        count(*) FILTER (score >= 0.7 AND outcome) AS hits,
        {safe_divide("hits", "selected")} AS "precision", {safe_divide("hits", "hires")} AS recall,
        {safe_divide("2 * hits", "selected + hires")} AS f1,
        avg(((score >= 0.7) = outcome)::INT) AS accuracy,
        least(hires, labelled - hires, selected) > 0 AS telling,
        (sum(mid_rank) FILTER (outcome) - hires * (hires + 1) / 2)
            / nullif(hires * (labelled - hires), 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {keys}NULL ORDER BY score)
            + (count(*) OVER (PARTITION BY {keys}score) - 1) / 2 AS mid_rank
        FROM ({source_query}) WHERE outcome IS NOT NULL
    )
    GROUP BY ({", ".join(group_columns)})
)"""
