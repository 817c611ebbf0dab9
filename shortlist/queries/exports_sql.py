"""The export queries in DuckDB SQL."""

from shortlist.domain import APPLICANT, CATEGORICAL_COLUMNS, JOB
from shortlist.queries.shared_sql import (
    CANDIDACIES,
    CURRENT_RECORDS,
    HISTORY_TEXT,
    PROFILES,
    applicant_field,
    job_field,
    json_object,
    build_statement,
)

_PAIR_TEXTS = (APPLICANT.text, JOB.text, *CATEGORICAL_COLUMNS)
_JOB_FIELDS = ("titulo_vaga", "cliente", *JOB.text_members[2:], *JOB.categories)

EXPORT_FIELD_CENSUS = build_statement(
    CURRENT_RECORDS,
    CANDIDACIES,
    """
units AS (
    SELECT 'applicants' AS export_name, record FROM current_applicants
    UNION ALL SELECT 'vacancies', record FROM current_vacancies
    UNION ALL SELECT 'prospects', json_object('prospects', candidacy) FROM candidacies
),
sections AS (
    SELECT export_name, member.key AS section, member.value AS content
    FROM units, json_each(record) AS member WHERE member.type = 'OBJECT'
)""",
    """
SELECT export_name, section, member.key AS field, count(*) AS present,
    count(*) FILTER (member.type = 'NULL') AS null_values,
    count(*) FILTER (member.value::VARCHAR = '""') AS empty_values,
    count(*) / any_value(total) AS present_share
FROM sections
JOIN (SELECT export_name, count(*) AS total FROM units GROUP BY 1) USING (export_name),
    json_each(content) AS member
GROUP BY 1, 2, 3""",
)

FLATTEN_APPLICANTS = build_statement(
    CURRENT_RECORDS,
    f"""
SELECT codigo_profissional, {applicant_field("nome")} AS nome, {applicant_field("email")} AS email,
    {applicant_field("idade")}::BIGINT AS idade, {applicant_field("cidade")} AS cidade,
    {applicant_field("local")} AS local,
    {applicant_field("objetivo_profissional")} AS objetivo_profissional,
    if(json_exists(record, '$.cv'), record ->> 'cv', '') AS cv_completo,
    {HISTORY_TEXT} AS historico_profissional_texto
FROM current_applicants""",
)

FLATTEN_JOBS = build_statement(
    CURRENT_RECORDS,
    f"""
SELECT codigo_vaga, {", ".join(f"{job_field(name)} AS {name}" for name in _JOB_FIELDS)}
FROM current_vacancies""",
)

JOIN_CANDIDACIES = build_statement(
    CURRENT_RECORDS,
    CANDIDACIES,
    f"""
SELECT c.codigo_vaga, list_position, c.codigo_profissional, status AS situacao_candidado,
    candidacy ->> 'nome' AS nome_prospect, title AS titulo_vaga_prospect,
    modality AS modalidade_vaga_prospect, a.codigo_profissional IS NOT NULL AS applicant_found,
    j.codigo_vaga IS NOT NULL AS job_found, nome_applicant, titulo_vaga
FROM candidacies c
LEFT JOIN (SELECT *, {applicant_field("nome")} AS nome_applicant FROM current_applicants) a
    ON a.codigo_profissional = c.codigo_profissional
LEFT JOIN (SELECT *, {job_field("titulo_vaga")} AS titulo_vaga FROM current_vacancies) j
    ON j.codigo_vaga = c.codigo_vaga""",
)

STATUS_FILTER_REPORT = build_statement(
    CURRENT_RECORDS,
    CANDIDACIES,
    """
SELECT status, CASE WHEN excluded THEN 'excluded' WHEN hired THEN 'hired' ELSE 'not_hired' END
        AS treatment,
    count(*) AS candidacies, count(DISTINCT codigo_vaga) AS jobs,
    count(*) / sum(count(*)) OVER () AS share
FROM candidacies GROUP BY 1, 2""",
)

PREPARE_TRAINING_PAIRS = build_statement(
    CURRENT_RECORDS,
    CANDIDACIES,
    PROFILES,
    f"""
SELECT codigo_vaga || ':' || list_position AS pair_id,
    {", ".join(f"coalesce({name}, '') AS {name}" for name in _PAIR_TEXTS)}, hired::INT AS contratado
FROM candidacies
LEFT JOIN applicant_profiles USING (codigo_profissional)
LEFT JOIN job_profiles USING (codigo_vaga)
WHERE NOT excluded""",
)


def _earliest_entries_cte(export_name: str, code: str) -> str:
    return f"""
{export_name} AS (
    SELECT * FROM main.{export_name} WHERE {json_object("record_json")} IS NOT NULL
    QUALIFY entry_no = min(entry_no) OVER (PARTITION BY {code})
)"""


_FIRST_PAIRS = build_statement(
    _earliest_entries_cte("applicants", "codigo_profissional"),
    _earliest_entries_cte("vacancies", "codigo_vaga"),
    _earliest_entries_cte("prospects", "codigo_vaga"),
    f"FROM ({PREPARE_TRAINING_PAIRS})",
)
_PAIR_VALUES = (*_PAIR_TEXTS, "contratado")
_DIFFERING = ", ".join(
    f"if(b.{name} != a.{name}, '{name}', NULL)" for name in sorted(_PAIR_VALUES)
)

REFRESH_TRAINING_PAIRS = f"""
SELECT coalesce(a.pair_id, b.pair_id) AS pair_id,
    CASE WHEN b.pair_id IS NULL THEN 'inserted' WHEN a.pair_id IS NULL THEN 'deleted'
        WHEN b != a THEN 'updated' ELSE 'kept' END AS action,
    concat_ws(',', {_DIFFERING}) AS changed_columns,
    {", ".join(f"coalesce(a.{name}, b.{name}) AS {name}" for name in _PAIR_VALUES)}
FROM ({_FIRST_PAIRS}) b FULL JOIN ({PREPARE_TRAINING_PAIRS}) a ON a.pair_id = b.pair_id"""

PAIR_CSV_ROUND_TRIP = f"""
SELECT pair_id,
    nullif(nullif(nullif(COLUMNS(* EXCLUDE (pair_id, contratado)), ''), 'NA'), 'None'),
    contratado
FROM training_pairs"""

PAIR_TABLE_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS total_rows,
    count({name}) AS non_null, count(*) FILTER (coalesce({name}::VARCHAR, '') = '') AS empty_cells
FROM training_pairs"""
    for name, data_type in {
        "pair_id": "bigint",
        **dict.fromkeys(_PAIR_TEXTS, "string"),
        "contratado": "int",
    }.items()
)
