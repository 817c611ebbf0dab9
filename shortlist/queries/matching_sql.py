"""The matching queries in DuckDB SQL."""

from shortlist.domain import EXPORT_FIELD_NAMES, JOB
from shortlist.queries.scoring_sql import VALIDATE_REQUESTS
from shortlist.queries.shared_sql import (
    CANDIDACIES,
    CURRENT_RECORDS,
    HISTORY_TEXT,
    PROFILES,
    SCORES,
    applicant_field,
    collapse_whitespace,
    json_object,
    payload_text,
    concat_with_spaces,
    build_statement,
)

_EXPORTS = (CURRENT_RECORDS, CANDIDACIES, PROFILES)


def _job_profile_field(name: str) -> str:
    return f"""record ->> '$.perfil_vaga."{EXPORT_FIELD_NAMES.get(name, name)}"'"""


# Cross join all applicants with `jobs`. Each applicant and job first gets a partial logit by
# being scored as a pair whose other side is null.
_POOL = (
    """
pairs AS (
    SELECT 'a' || codigo_profissional AS pair_id, * FROM applicant_profiles
    UNION ALL BY NAME SELECT 'j' || codigo_vaga AS pair_id, * FROM jobs
)""",
    SCORES,
    """
halves AS (
    SELECT codigo_profissional, codigo_vaga, coalesce(logit, 0) AS logit, coalesce(has, []) AS has
    FROM pairs
    LEFT JOIN (
        SELECT pair_id, sum(coefficient * value) AS logit FROM feature_values
        WHERE model_version = '2.0'
            AND (pair_id[1] = 'a') = (
                starts_with(block, 'applicant')
                OR block = 'category' AND starts_with(feature, 'local_'))
        GROUP BY pair_id
    ) USING (pair_id)
    LEFT JOIN (SELECT pair_id, list(skill) AS has FROM skills GROUP BY pair_id) USING (pair_id)
),
pool AS (
    SELECT *, row_number() OVER (
        PARTITION BY codigo_vaga ORDER BY round(probability, 9) DESC, codigo_profissional) AS rank
    FROM (
        SELECT j.codigo_vaga, a.codigo_profissional,
            1 / (1 + exp(-a.logit - j.logit - coefficient * len(list_intersect(a.has, j.has))))
                AS probability
        FROM halves a, halves j, model_features
        WHERE a.codigo_profissional IS NOT NULL AND j.codigo_vaga IS NOT NULL
            AND model_version = '2.0' AND block = 'overlap'
    )
    ANTI JOIN (SELECT * FROM candidacies WHERE hired) USING (codigo_vaga, codigo_profissional)
)""",
)

_WHOLE_POOL = (
    *_EXPORTS,
    "\njobs AS (SELECT * FROM job_profiles WHERE is_vacancy)",
    *_POOL,
)

_APPLIED = (
    *_EXPORTS,
    """
pairs AS (
    SELECT [codigo_vaga, codigo_profissional]::JSON::VARCHAR AS pair_id, *
    FROM (
        SELECT codigo_vaga, codigo_profissional, bool_or(hired) AS hired
        FROM candidacies GROUP BY ALL
    )
    JOIN applicant_profiles USING (codigo_profissional)
    JOIN job_profiles USING (codigo_vaga)
    WHERE is_vacancy
)""",
    SCORES,
)

RANK_JOB_CANDIDACIES = build_statement(
    *_APPLIED,
    """
SELECT codigo_vaga, codigo_profissional, probability,
    coalesce(shared, 0)::INT AS common_skills_count,
    row_number() OVER (
        PARTITION BY codigo_vaga ORDER BY round(probability, 9) DESC, codigo_profissional
    )::INT AS rank
FROM served LEFT JOIN shared_skills USING (pair_id)""",
)

RECOMMEND_FOR_JOB = build_statement(
    *_WHOLE_POOL,
    """
SELECT * FROM pool WHERE codigo_vaga = (
    SELECT codigo_vaga FROM current_vacancies LEFT JOIN candidacies USING (codigo_vaga)
    GROUP BY codigo_vaga ORDER BY count(list_position) DESC, codigo_vaga LIMIT 1
)""",
)

RECOMMEND_FOR_NEW_JOB = build_statement(
    *_EXPORTS,
    f"""
jobs AS (
    SELECT request_id, job ->> 'codigo_vaga' AS codigo_vaga,
        {collapse_whitespace(payload_text("job", JOB))} AS job_text_features,
        {", ".join(f"job ->> '{name}' AS {name}" for name in JOB.categories)}
    FROM (SELECT *, ({json_object("body_json")}) -> 'job' AS job FROM predict_requests)
    WHERE request_id IN (SELECT request_id FROM ({VALIDATE_REQUESTS}) WHERE valid)
    ORDER BY (job ->> 'codigo_vaga') IN (SELECT v.codigo_vaga FROM current_vacancies v),
        ts DESC, request_id DESC
    LIMIT 1
)""",
    *_POOL,
    "SELECT request_id, pool.* FROM jobs, pool",
)

SELECTION_RATE_AUDIT = build_statement(
    *_APPLIED,
    f"""
rates AS (
    SELECT attribute, group_value, count(*) AS pairs,
        count(*) FILTER (probability >= 0.7) AS selected, count(*) FILTER (hired) AS hired,
        avg((probability >= 0.7)::INT) AS selection_rate,
        avg((probability >= 0.7)::INT) FILTER (hired) AS recall
    FROM served JOIN (
        SELECT codigo_profissional, unnest(['sexo', 'pcd']) AS attribute,
            coalesce(unnest([{applicant_field("sexo")}, {applicant_field("pcd")}]), '')
                AS group_value
        FROM current_applicants
    ) USING (codigo_profissional)
    GROUP BY attribute, group_value
)""",
    """
SELECT *, if(group_value = '', NULL, selection_rate)
    / nullif(max(selection_rate) FILTER (group_value != '') OVER (PARTITION BY attribute), 0)
    AS impact_ratio
FROM rates""",
)

TOP_CANDIDATES_ALL_JOBS = build_statement(
    *_WHOLE_POOL,
    """
SELECT codigo_vaga, rank::INT AS rank, codigo_profissional, probability
FROM pool WHERE rank <= 10""",
)

SKILL_SUPPLY_DEMAND = build_statement(
    *_EXPORTS,
    """
skills AS (SELECT term AS skill FROM word_lists WHERE list_name = 'skill'),
supply AS (
    SELECT skill, codigo_profissional FROM skills, applicant_profiles
    WHERE contains(lower(applicant_text_features), skill)
),
demand AS (
    SELECT skill, codigo_vaga FROM skills, job_profiles
    WHERE is_vacancy AND contains(lower(job_text_features), skill)
),
matches AS (
    SELECT skill, hired FROM candidacies
    JOIN supply USING (codigo_profissional) JOIN demand USING (skill, codigo_vaga)
    WHERE NOT excluded
)""",
    """
SELECT *, hired / nullif(matched, 0) AS hire_rate FROM (
    SELECT skill,
        (SELECT count(*) FROM supply WHERE skill = s.skill) AS applicants,
        (SELECT count(*) FROM demand WHERE skill = s.skill) AS jobs,
        (SELECT count(*) FROM matches WHERE skill = s.skill) AS matched,
        (SELECT count(*) FROM matches WHERE skill = s.skill AND hired) AS hired
    FROM skills s
)""",
)

HISTORY_BACKFILL = build_statement(
    CURRENT_RECORDS,
    CANDIDACIES,
    f"""
pairs AS (
    SELECT codigo_vaga || ':' || list_position AS pair_id, *
    FROM candidacies
    JOIN (
        SELECT codigo_profissional, record ->> '$.infos_basicas.local' AS local,
            record ->> '$.infos_basicas.objetivo_profissional' AS objective,
            {concat_with_spaces("objective", HISTORY_TEXT, "record ->> 'cv'")} AS applicant_text_features
        FROM current_applicants WHERE len(json_keys(record)) > 0
    ) USING (codigo_profissional)
    JOIN (
        SELECT codigo_vaga, record ->> '$.informacoes_basicas.titulo_vaga' AS own_title,
            {", ".join(f"{_job_profile_field(name)} AS {name}" for name in JOB.categories)},
            {concat_with_spaces("own_title", "own_title", *map(_job_profile_field, JOB.text_members[2:]))}
                AS job_text_features
        FROM current_vacancies WHERE len(json_keys(record)) > 0
    ) USING (codigo_vaga)
)""",
    SCORES,
    """
SELECT codigo_vaga, list_position, codigo_profissional, probability, hired AS was_hired
FROM served""",
)
