SELECT
    i.seller_state,
    c.customer_state,
    count(*) AS items_sold,
    count(DISTINCT i.order_id) AS orders_count,
    CAST(sum(i.net_item_revenue) AS DECIMAL(38,2)) AS net_revenue,
    CAST(sum(i.freight_value) AS DECIMAL(38,2)) AS freight_value
FROM fct_order_items AS i
LEFT JOIN customers AS c ON c.customer_id = i._customer_id
WHERE i.is_delivered = 1
GROUP BY 1, 2
