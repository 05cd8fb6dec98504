"""Brute-force DuckDB SQL reference implementations of the exact corpus queries."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents),
worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
placed AS (
    SELECT is_item, id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS first
    FROM worded),
sizes AS (SELECT DISTINCT least(n, 13) AS size FROM placed WHERE is_item),
windows AS (
    SELECT is_item, id, size, first, string_agg(word, ' ') OVER (
        PARTITION BY is_item, id, size ORDER BY first
        ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING) AS phrase
    FROM placed, sizes WHERE NOT is_item OR size = least(n, 13) QUALIFY first + size <= n),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.first, doc.first + doc.size)) AS word
    FROM windows doc JOIN windows item USING (phrase) WHERE item.is_item AND NOT doc.is_item),
totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN totals USING (id) WHERE NOT is_item
"""

REPEATED_PASSAGES = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded),
windows AS (
    SELECT doc_id, word, place, CASE WHEN place + 35 <= n THEN string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) END AS phrase
    FROM placed),
repeated AS (SELECT phrase, true AS recurs FROM windows GROUP BY phrase HAVING count(*) > 1),
judged AS (
    SELECT doc_id, word, place,
        count(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 0 AS removed
    FROM windows LEFT JOIN repeated USING (phrase))
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
