delivered_orders AS (
    SELECT
        order_id,
        date_diff('day', CAST(max(order_estimated_delivery_date) AS DATE), CAST(max(order_delivered_customer_date) AS DATE))
            AS delay
    FROM shop_orders
    WHERE order_status = 'delivered' AND order_id IS NOT NULL
    GROUP BY order_id
    HAVING max(order_delivered_customer_date) IS NOT NULL AND max(order_estimated_delivery_date) IS NOT NULL
),
distinct_reviews AS (
    SELECT DISTINCT review_id, order_id, review_score
    FROM order_reviews
    WHERE order_id IS NOT NULL AND review_score IS NOT NULL
),
banded AS (
    SELECT
        o.order_id,
        CASE
            WHEN o.delay <= -8 THEN 'early_8_plus'
            WHEN o.delay <= -1 THEN 'early_1_7'
            WHEN o.delay = 0 THEN 'on_estimate'
            WHEN o.delay <= 3 THEN 'late_1_3'
            WHEN o.delay <= 7 THEN 'late_4_7'
            ELSE 'late_8_plus'
        END AS delay_band,
        r.review_score
    FROM delivered_orders AS o
    LEFT JOIN distinct_reviews AS r ON r.order_id = o.order_id
),
per_band AS (
    SELECT
        delay_band,
        count(DISTINCT order_id) AS delivered_orders,
        count(DISTINCT order_id) FILTER (WHERE review_score IS NOT NULL) AS reviewed_orders,
        count(review_score) AS reviews,
        CAST(sum(review_score) AS HUGEINT) AS score_sum,
        count(*) FILTER (WHERE review_score <= 2) AS low
    FROM banded
    GROUP BY delay_band
)
SELECT
    delay_band, delivered_orders, reviewed_orders, reviews,
    CAST(CAST(sign(score_sum) * sign(reviews) * ((200 * abs(score_sum) + abs(reviews)) // nullif(2 * abs(reviews), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS avg_score,
    CAST(CAST(sign(low) * sign(reviews) * ((20000 * abs(low) + abs(reviews)) // nullif(2 * abs(reviews), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS low_score_share_pct
FROM per_band
