"""DuckDB SQL reference implementations of selected corpus queries, not optimized for scale."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LOWER_TEXT = _LOWER.format("coalesce(text, '')")
_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_WORDS} AS words FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([words[n:n + 9] FOR n IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM items WHERE len(words) > 0
), passages AS (
    SELECT doc, unnest(range(1, len(words) + 1)) AS start,
           unnest([words[n:n + size - 1] FOR n IN range(1, len(words) + 1)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)
), hit_words AS (
    SELECT doc, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS position
    FROM passages JOIN windows USING (phrase)
), hits AS (
    SELECT doc, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.doc IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""

URL_RULE_VERDICTS_SQL = f"""
WITH rules(verdict, domain, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), urls AS (
    SELECT row_number() OVER () AS page, page_id,
           {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
-- This holds for pages without redirects or canonical links.
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict,
       NULL::VARCHAR AS blocked_alias
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(rule) DESC) = 1
"""

LARGEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [try_cast(floor(1024 * x::DOUBLE) AS BIGINT) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, v.vector)]), 0) AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scores QUALIFY rank <= 10
"""
