"""The feature queries in DuckDB SQL."""

from shortlist.domain import CATEGORICAL_COLUMNS
from shortlist.queries.shared_sql import (
    FEATURE_VALUES,
    SCORES,
    TRAINING_PAIRS,
    TOKEN_CTES,
    unpivot_categories,
    build_statement,
)

_VOCABULARIES = """
vocabularies AS (
    SELECT side, term, (row_number() OVER (PARTITION BY side ORDER BY term) - 1)::INT AS term_index,
        total_count, doc_count, ln((1 + (SELECT count(*) FROM pairs)) / (1 + doc_count)) + 1 AS idf
    FROM (
        SELECT side, term, sum(mentions)::BIGINT AS total_count, count(*) AS doc_count
        FROM term_counts GROUP BY side, term
        QUALIFY row_number() OVER (PARTITION BY side ORDER BY total_count DESC, term) <= 5000
    )
)"""

_INDICATORS = f"""
indicators AS (
    SELECT category, category_value, category || '_' || category_value AS feature,
        (row_number() OVER (ORDER BY list_position({list(CATEGORICAL_COLUMNS)}, category), category_value)
            - 1)::INT AS feature_index,
        count(*) AS pairs
    FROM {unpivot_categories("pairs")} GROUP BY category, category_value
)"""

TOKENIZE_TEXTS = build_statement(
    TRAINING_PAIRS,
    TOKEN_CTES,
    r"""
SELECT pair_id, side, coalesce(array_to_string(words, ' '), '') AS tokens,
    len(words)::INT AS token_count
FROM (
    SELECT *, list_filter(regexp_extract_all(text, '[\p{L}\p{N}_]{2,}'),
        lambda word: NOT list_contains(stop_words, word)) AS words
    FROM texts, (SELECT list(term) AS stop_words FROM word_lists WHERE list_name = 'stop_word')
)""",
)

TFIDF_FIT = build_statement(
    TRAINING_PAIRS, TOKEN_CTES, _VOCABULARIES, "SELECT * FROM vocabularies"
)

TFIDF_TRANSFORM = build_statement(
    TRAINING_PAIRS,
    SCORES,
    """
SELECT pair_id, replace(block, '_term', '') AS side, feature AS term, value AS weight
FROM feature_values WHERE model_version = '2.0' AND block IN ('applicant_term', 'job_term')""",
)

SKILL_FEATURES = build_statement(
    """
flags AS (
    SELECT pair_id, word_no, term,
        contains(lower(coalesce(applicant_text_features, '')), term) AS has,
        contains(lower(coalesce(job_text_features, '')), term) AS requires
    FROM training_pairs, word_lists WHERE list_name = 'skill'
)""",
    """
SELECT pair_id,
    coalesce(string_agg(term, ',' ORDER BY word_no) FILTER (has), '') AS applicant_skills,
    coalesce(string_agg(term, ',' ORDER BY word_no) FILTER (requires), '') AS job_skills,
    string_agg(has::INT, '' ORDER BY word_no) AS applicant_has,
    string_agg(requires::INT, '' ORDER BY word_no) AS job_requires,
    (count(*) FILTER (has AND requires))::INT AS common_skills_count
FROM flags GROUP BY pair_id""",
)

ONE_HOT_FIT = build_statement(TRAINING_PAIRS, _INDICATORS, "SELECT * FROM indicators")

ONE_HOT_APPLY = f"""
SELECT pair_id, category, feature, feature_index
FROM {unpivot_categories("training_pairs", "pair_id")}
JOIN (
    SELECT feature, (row_number() OVER (ORDER BY feature_no) - 1)::INT AS feature_index
    FROM model_features WHERE model_version = '2.0' AND block = 'category'
) ON feature = category || '_' || category_value"""

ASSEMBLE_FEATURES = build_statement(
    TRAINING_PAIRS,
    TOKEN_CTES,
    _VOCABULARIES,
    _INDICATORS,
    """
known AS (
    SELECT '' AS model_version, block, feature, idf,
        (row_number() OVER (ORDER BY block_no, place) - 1)::INT AS feature_index
    FROM (
        SELECT if(side = 'applicant', 1, 2) AS block_no, side || '_term' AS block, term AS feature,
            idf, term_index AS place
        FROM vocabularies
        UNION ALL SELECT 3, 'category', feature, 1, feature_index FROM indicators
        UNION ALL SELECT 4, 'applicant_has', term, 1, word_no FROM word_lists
            WHERE list_name = 'skill'
        UNION ALL SELECT 5, 'job_requires', term, 1, word_no FROM word_lists
            WHERE list_name = 'skill'
        UNION ALL SELECT 6, 'overlap', 'common_skills_count', 1, 0
    )
)""",
    FEATURE_VALUES,
    "SELECT pair_id, feature_index, block, feature, value FROM feature_values",
)
