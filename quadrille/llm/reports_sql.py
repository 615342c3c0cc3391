"""DuckDB equivalents of the ``reports`` that can be expressed in SQL. Queries read views named after the tables."""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split
), windows AS (
    SELECT doc_id, place, n,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 19 FOLLOWING)
               AS passage
    FROM words
), repeats AS (
    SELECT doc_id, place, true AS repeated FROM windows WHERE place + 19 <= n
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), judged AS (
    SELECT doc_id, place, word, count(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) > 0 AS gone
    FROM words LEFT JOIN repeats USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
