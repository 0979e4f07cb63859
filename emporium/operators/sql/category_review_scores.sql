pairs AS (
    SELECT DISTINCT order_id, product_category_name FROM fct_order_items WHERE is_delivered = 1
),
joined AS (
    SELECT p.order_id, p.product_category_name, r.review_score
    FROM pairs AS p JOIN order_reviews AS r ON r.order_id = p.order_id
    WHERE r.review_score IS NOT NULL
)
SELECT
    product_category_name, reviewed_orders, reviews,
    CAST(CAST(sign(score_sum) * sign(reviews) * ((200 * abs(score_sum) + abs(reviews)) // nullif(2 * abs(reviews), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS avg_score,
    CAST(CAST(sign(low) * sign(reviews) * ((20000 * abs(low) + abs(reviews)) // nullif(2 * abs(reviews), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS low_score_share_pct
FROM (
    SELECT
        product_category_name,
        count(DISTINCT order_id) AS reviewed_orders,
        count(*) AS reviews,
        CAST(sum(review_score) AS HUGEINT) AS score_sum,
        count(*) FILTER (WHERE review_score <= 2) AS low
    FROM joined
    GROUP BY product_category_name
)
