"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark),
worded AS MATERIALIZED (
    SELECT kind, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
numbered AS (
    SELECT kind, id, row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded),
ahead AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM numbered),
windows AS (
    SELECT coalesce(id::VARCHAR, '') AS item, len(run) AS width, array_to_string(run, ' ') AS phrase
    FROM ahead WHERE kind = 'item' AND len(run) = least(n_words, 10)),
phrases AS (
    SELECT row_no, place, width, array_to_string(run[:width], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT width FROM windows) WHERE kind = 'document'),
hit_words AS (
    SELECT row_no, item, unnest(range(place, place + width)) AS hit FROM phrases JOIN windows USING (phrase, width)),
hits AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hit_words GROUP BY ALL)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (row_no) WHERE kind = 'document'
"""
