"""DuckDB SQL equivalents of the training queries that have an exact expected result."""

CLASS_WEIGHTS = """
SELECT contratado, count(*) AS pairs, count(*) / sum(count(*)) OVER () AS share,
    sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM training_pairs GROUP BY contratado"""

MODEL_BUNDLE_RELOAD = """
SELECT model_version, block, feature, idf, coefficient, NULL::INT AS list_position
FROM model_features
UNION ALL
SELECT model_version, list_name, term, NULL, NULL,
    (row_number() OVER (PARTITION BY model_version, list_name ORDER BY word_no) - 1)::INT
FROM (SELECT DISTINCT model_version FROM model_features), word_lists
WHERE list_name IN ('skill', 'stop_word')"""
