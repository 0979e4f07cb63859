words AS (
    SELECT review_score, unnest(list_distinct(regexp_extract_all(lower(review_comment_message), '[\p{L}\p{M}\p{N}]+'))) AS word
    FROM (SELECT DISTINCT * FROM order_reviews WHERE review_score IS NOT NULL AND review_comment_message IS NOT NULL)
),
terms AS (
    SELECT word, count(*) AS n, count(*) FILTER (review_score <= 2) AS low, CAST(sum(review_score) AS BIGINT) AS total FROM words GROUP BY word
)
-- Adding half a unit before the whole division rounds half away from zero.
SELECT
    word, n AS reviews_count, low AS low_score_count,
    CAST(CAST((20000 * low + n) // (2 * n) AS DECIMAL(20,0)) / 100 AS DECIMAL(20,2)) AS low_score_share_pct,
    CAST(CAST((200 * total + n) // (2 * n) AS DECIMAL(20,0)) / 100 AS DECIMAL(20,2)) AS avg_score
FROM terms
