WITH tokens AS MATERIALIZED (
    SELECT doc_id, unnest(list_append(words, '')) AS token, checksum % 7 = 2 AS held_out
    FROM $spaced_words JOIN $id_checksums USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT ifnull(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((ifnull(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
