-- uses: document_words
WITH placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = 35 AS is_whole
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
counted AS (SELECT *, is_whole AND count(*) OVER (PARTITION BY phrase) > 1 AS recurs FROM windows),
kept AS (
    SELECT doc_id, place, word
    FROM counted
    QUALIFY NOT bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING)
),
joined AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM kept
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM document_words LEFT JOIN joined USING (doc_id)
