cats AS (
    SELECT DISTINCT order_id, product_category_name AS category
    FROM fct_order_items
    WHERE is_delivered = 1 AND product_category_name IS NOT NULL
),
each_cat AS (
    SELECT category, count(*) AS orders_with FROM cats GROUP BY category
),
pairs AS (
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders_together
    FROM cats AS a JOIN cats AS b ON a.order_id = b.order_id AND a.category < b.category
    GROUP BY 1, 2
)
SELECT
    p.category_a, p.category_b, p.orders_together,
    ea.orders_with AS orders_with_a, eb.orders_with AS orders_with_b,
    CAST(CAST(sign(p.orders_together) * sign(ea.orders_with) * ((20000 * abs(p.orders_together) + abs(ea.orders_with)) // nullif(2 * abs(ea.orders_with), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS share_of_a_pct
FROM pairs AS p
JOIN each_cat AS ea ON ea.category = p.category_a
JOIN each_cat AS eb ON eb.category = p.category_b
