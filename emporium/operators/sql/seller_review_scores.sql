seller_orders AS (
    SELECT DISTINCT seller_id, order_id FROM fct_order_items WHERE is_delivered = 1
),
distinct_reviews AS (
    SELECT DISTINCT review_id, order_id, review_score
    FROM order_reviews
    WHERE order_id IS NOT NULL AND review_score IS NOT NULL
),
joined AS (
    SELECT s.seller_id, s.order_id, r.review_id, r.review_score
    FROM seller_orders AS s
    LEFT JOIN distinct_reviews AS r ON r.order_id = s.order_id
),
per_seller AS (
    SELECT
        seller_id,
        count(DISTINCT order_id) AS delivered_orders,
        count(DISTINCT order_id) FILTER (WHERE review_score IS NOT NULL) AS reviewed_orders,
        count(review_score) AS reviews,
        CAST(sum(review_score) AS HUGEINT) AS score_sum,
        count(*) FILTER (WHERE review_score <= 2) AS low
    FROM joined
    GROUP BY seller_id
),
states AS (
    SELECT seller_id, max(seller_state) AS seller_state FROM stg_sellers GROUP BY seller_id
)
SELECT
    p.seller_id, st.seller_state, p.delivered_orders, p.reviewed_orders,
    CAST(CAST(sign(p.reviewed_orders) * sign(p.delivered_orders) * ((20000 * abs(p.reviewed_orders) + abs(p.delivered_orders)) // nullif(2 * abs(p.delivered_orders), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS reviewed_share_pct,
    p.reviews,
    CAST(CAST(sign(p.score_sum) * sign(p.reviews) * ((200 * abs(p.score_sum) + abs(p.reviews)) // nullif(2 * abs(p.reviews), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS avg_score,
    CAST(CAST(sign(p.low) * sign(p.reviews) * ((20000 * abs(p.low) + abs(p.reviews)) // nullif(2 * abs(p.reviews), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS low_score_share_pct
FROM per_seller AS p
LEFT JOIN states AS st ON st.seller_id = p.seller_id
