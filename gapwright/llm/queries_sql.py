"""Naive DuckDB reference SQL that defines a corpus report's output without anchors or hashing."""

PASSAGE_REMOVAL_REPORT = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS run
        FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
    judged AS (
        SELECT *, run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeated
        FROM windows),
    covered AS (
        SELECT *, bool_or(repeated) OVER behind AS cut
        FROM judged
        WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING))
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (cut) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
    FROM texts LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
"""
