SELECT order_status, orders_count, CAST(CAST(sign(orders_count) * sign(total) * ((20000 * abs(orders_count) + abs(total)) // nullif(2 * abs(total), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS share_pct
FROM (
    SELECT *, sum(orders_count) OVER () AS total
    FROM (SELECT order_status, count(*) AS orders_count FROM shop_orders GROUP BY order_status)
)
