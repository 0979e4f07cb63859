order_products AS (
    SELECT DISTINCT order_id, product_id FROM fct_order_items WHERE is_delivered = 1 AND product_id IS NOT NULL
),
order_people AS (
    SELECT DISTINCT order_id, customer_unique_id FROM fct_orders WHERE is_delivered = 1 AND customer_unique_id IS NOT NULL
),
per_buyer AS (
    SELECT p.product_id, o.customer_unique_id, count(DISTINCT p.order_id) AS orders
    FROM order_products AS p
    JOIN order_people AS o ON o.order_id = p.order_id
    GROUP BY 1, 2
),
per_product AS (
    SELECT product_id, count(*) AS buyers, count(*) FILTER (WHERE orders >= 2) AS return_buyers
    FROM per_buyer
    GROUP BY product_id
)
SELECT
    product_id, buyers, return_buyers,
    CAST(CAST(sign(return_buyers) * sign(buyers) * ((20000 * abs(return_buyers) + abs(buyers)) // nullif(2 * abs(buyers), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS return_share_pct
FROM per_product
