cube_buyers AS (
    SELECT o.order_id, max(c.customer_state) AS customer_state, max(c.customer_unique_id) AS person
    FROM shop_orders AS o JOIN customers AS c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered'
    GROUP BY o.order_id
)
SELECT
    CAST(1 - grouping(purchase_month) AS INTEGER) AS by_month,
    CAST(1 - grouping(product_category_name) AS INTEGER) AS by_category,
    CAST(1 - grouping(customer_state) AS INTEGER) AS by_state,
    purchase_month,
    product_category_name,
    customer_state,
    count(*) AS items_sold,
    count(DISTINCT i.order_id) AS orders_count,
    count(DISTINCT person) AS customers_count,
    CAST(sum(net_item_revenue) AS DECIMAL(38,2)) AS net_revenue,
    CAST(sum(gross_profit) AS DECIMAL(38,2)) AS gross_profit
FROM fct_order_items AS i
LEFT JOIN cube_buyers AS b ON i.order_id = b.order_id
WHERE is_delivered = 1
GROUP BY CUBE (purchase_month, product_category_name, customer_state)
