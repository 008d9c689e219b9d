"""DuckDB queries for the corpus reports that can be expressed exactly in SQL.

The queries compare strings directly, without hashing or indexes.
"""

from string import ascii_lowercase, ascii_uppercase

_LOWER_CASE = f"'{ascii_uppercase}', '{ascii_lowercase}'"
_WORDS = rf"regexp_extract_all(translate(coalesce(text, ''), {_LOWER_CASE}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

URL_VERDICTS = f"""
WITH rules(verdict, suffix, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER_CASE}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN LATERAL (
    SELECT suffix || prefix AS rule, verdict FROM rules
    WHERE ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
    ORDER BY length(rule) DESC LIMIT 1
) ON true
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark
), windows AS (
    SELECT DISTINCT item_id, size, words[place] AS word, array_to_string(words[place:place + size - 1], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, len(words) - size + 1)) AS place FROM items WHERE size > 0)
), places AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS ahead
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
), hits AS (
    SELECT row_no, item_id, unnest(range(place, place + size)) AS hit
    FROM places JOIN windows USING (word)
    WHERE starts_with(ahead || ' ', phrase || ' ')
), totals AS (
    SELECT row_no, count(DISTINCT hit) AS hit_words, count(DISTINCT item_id) AS hit_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(hit_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN totals USING (row_no)
"""
