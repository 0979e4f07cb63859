cats AS (
    SELECT DISTINCT order_id, product_category_name AS category
    FROM fct_order_items
    WHERE is_delivered = 1 AND product_category_name IS NOT NULL
),
each_cat AS (
    SELECT category, count(*) AS orders_with FROM cats GROUP BY category
),
any_cat AS (
    SELECT count(DISTINCT order_id) AS orders_with_any FROM cats
),
pairs AS (
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders_together
    FROM cats AS a JOIN cats AS b ON a.order_id = b.order_id AND a.category < b.category
    GROUP BY 1, 2
),
terms AS (
    SELECT
        p.category_a, p.category_b, p.orders_together,
        ea.orders_with AS orders_with_a, eb.orders_with AS orders_with_b, t.orders_with_any,
        CAST(ea.orders_with AS HUGEINT) * eb.orders_with AS ab,
        CAST(p.orders_together AS HUGEINT) * t.orders_with_any AS nt
    FROM pairs AS p
    JOIN each_cat AS ea ON ea.category = p.category_a
    JOIN each_cat AS eb ON eb.category = p.category_b
    CROSS JOIN any_cat AS t
)
SELECT
    category_a, category_b, orders_together, orders_with_a, orders_with_b, orders_with_any,
    CAST(CAST((200 * ab + orders_with_any) // (2 * orders_with_any) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS expected_together,
    CAST(CAST((200 * nt + ab) // (2 * ab) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS lift
FROM terms
