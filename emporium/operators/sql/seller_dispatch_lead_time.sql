dispatch AS (
    SELECT order_id, min(order_approved_at) AS approved_at, min(order_delivered_carrier_date) AS handed_over_at
    FROM shop_orders
    WHERE order_id IS NOT NULL
    GROUP BY order_id
),
seller_orders AS (
    SELECT seller_id, order_id, max(seller_state) AS seller_state
    FROM fct_order_items
    WHERE is_delivered = 1
    GROUP BY seller_id, order_id
),
timed AS (
    SELECT
        s.seller_id, s.seller_state,
        date_diff('microsecond', d.approved_at, d.handed_over_at) AS us
    FROM seller_orders AS s
    LEFT JOIN dispatch AS d ON d.order_id = s.order_id
),
per_seller AS (
    SELECT
        seller_id,
        max(seller_state) AS seller_state,
        count(*) AS delivered_orders,
        count(*) FILTER (WHERE us >= 0) AS timed_orders,
        count(*) FILTER (WHERE us < 0) AS handover_before_approval,
        CAST(sum(us) FILTER (WHERE us >= 0) AS HUGEINT) AS us_sum,
        median(us // 3600000000) FILTER (WHERE us >= 0) AS median_hours
    FROM timed
    GROUP BY seller_id
)
SELECT
    seller_id, seller_state, delivered_orders, timed_orders, handover_before_approval,
    CAST(CAST((2 * us_sum + timed_orders * 36000000) // nullif(2 * timed_orders * 36000000, 0) AS DECIMAL(18,0)) * 0.01
        AS DECIMAL(20,2)) AS avg_lead_hours,
    CAST(median_hours AS DECIMAL(20,2)) AS median_lead_hours
FROM per_seller
