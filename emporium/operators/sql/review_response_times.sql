SELECT
    review_month, reviews, answered,
    CAST(CAST(sign(s) * sign(CAST(answered AS HUGEINT) * 100) * ((200 * abs(s) + abs(CAST(answered AS HUGEINT) * 100)) // nullif(2 * abs(CAST(answered AS HUGEINT) * 100), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS avg_answer_days,
    CAST(CAST(sign(fast) * sign(answered) * ((20000 * abs(fast) + abs(answered)) // nullif(2 * abs(answered), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS within_two_days_pct,
    answered_before_created
FROM (
    SELECT
        CAST(date_trunc('month', review_creation_date) AS DATE) AS review_month,
        count(*) AS reviews,
        count(review_answer_days) AS answered,
        CAST(sum(review_answer_days) * 100 AS HUGEINT) AS s,
        count(*) FILTER (WHERE review_answer_days BETWEEN 0 AND 2) AS fast,
        count(*) FILTER (WHERE review_answer_days < 0) AS answered_before_created
    FROM stg_order_reviews
    GROUP BY 1
)
