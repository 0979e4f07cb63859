handover AS (
    SELECT order_id, min(order_delivered_carrier_date) AS handed_over_at
    FROM shop_orders
    WHERE order_id IS NOT NULL
    GROUP BY order_id
),
seller_items AS (
    SELECT
        i.seller_id, i.seller_state, i.shipping_limit_date, h.handed_over_at,
        (h.handed_over_at IS NOT NULL AND i.shipping_limit_date IS NOT NULL) AS known
    FROM fct_order_items AS i
    LEFT JOIN handover AS h ON h.order_id = i.order_id
    WHERE i.is_delivered = 1
),
per_seller AS (
    SELECT
        seller_id,
        max(seller_state) AS seller_state,
        count(*) AS delivered_items,
        count(*) FILTER (WHERE known) AS handed_items,
        count(*) FILTER (WHERE known AND handed_over_at > shipping_limit_date) AS late_items,
        CAST(sum(date_diff('microsecond', shipping_limit_date, handed_over_at))
            FILTER (WHERE known AND handed_over_at > shipping_limit_date) AS HUGEINT) AS us
    FROM seller_items
    GROUP BY seller_id
)
SELECT
    seller_id, seller_state, delivered_items, handed_items, late_items,
    CAST(CAST(sign(late_items) * sign(handed_items) * ((20000 * abs(late_items) + abs(handed_items)) // nullif(2 * abs(handed_items), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS late_share_pct,
    CAST(CAST(sign(us) * ((2 * abs(us) + late_items * 864000000) // nullif(2 * late_items * 864000000, 0))
        AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS avg_late_days
FROM per_seller
