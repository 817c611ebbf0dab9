"""DuckDB reference SQL for the queries that can be expressed in SQL, with each table as a view.

These favour readability over speed and use brute-force all-pairs joins that the Spark code avoids.
"""

from shortlist.llm.queries import UNWANTED_HOST_WORDS, URL_RULES

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, c.vector)]), 0) AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND c.vec_id != q.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score::BIGINT AS score
FROM scores QUALIFY rank <= 20"""

URL_VERDICTS_SQL = f"""
WITH rules(ruling, domain, start) AS (VALUES {", ".join(map(str, URL_RULES))}),
parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_extract_all(regexp_replace(coalesce(html, ''), '<[^<>]*>', ' ', 'g'), '[A-Za-z]+')
            AS words
    FROM pages
),
blocklist AS (
    SELECT DISTINCT host AS listed FROM parsed
    WHERE list_has_any(regexp_split_to_array(host, '[.-]'), {list(UNWANTED_HOST_WORDS)})
    UNION
    SELECT host FROM parsed WHERE host != '' GROUP BY host
    HAVING greatest(2, count(*) / 2) <= count_if(
        len(list_intersect([lower(word) FOR word IN words], {list(UNWANTED_HOST_WORDS)})) >= 3)
)
SELECT page_id, host, path, domain || start AS rule,
    coalesce(ruling, if(EXISTS (FROM blocklist WHERE ends_with('.' || host, '.' || listed)),
        'block', 'allow')) AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
    doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same_text AS (PARTITION BY coalesce(text, ''))"""

SOURCE_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
used AS (
    SELECT lang, source, term, count(*) AS mentions, count(DISTINCT doc_id) AS texts
    FROM (
        SELECT doc_id, lang, source,
            unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts
    )
    GROUP BY ALL
),
sources AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT lang, source, term, coalesce(mentions, 0)::HUGEINT AS n
    FROM sources
    JOIN (SELECT lang, term FROM used GROUP BY ALL HAVING sum(texts) >= 10) USING (lang)
    LEFT JOIN used USING (lang, source, term)
),
shares AS (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
    FROM counts
),
language_shares AS (
    SELECT lang, term,
        1 + 1000000000 * (sum(n) + 2) // sum(sum(n) + 2) OVER (PARTITION BY lang) AS q
    FROM counts GROUP BY lang, term
),
parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
        coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = a.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares JOIN language_shares USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10"""
