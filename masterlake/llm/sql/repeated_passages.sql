WITH split AS (
    SELECT row_number() OVER () AS line, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT line, unnest(words) AS word, unnest(range(len(words))) AS position, len(words) AS n_words FROM split
), windows AS (
    SELECT line, position, word,
        CASE WHEN position + 35 <= n_words THEN string_agg(word, ' ') OVER (
            PARTITION BY line ORDER BY position ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
        ) END AS passage
    FROM placed
), judged AS (
    SELECT line, position, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows
), covered AS (
    SELECT line, position, word,
        bool_or(repeated) OVER (PARTITION BY line ORDER BY position ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
    FROM judged
), kept AS (
    SELECT line, count(*) AS n_kept, string_agg(word, ' ' ORDER BY position) AS kept_text
    FROM covered WHERE NOT removed GROUP BY line
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (line)
