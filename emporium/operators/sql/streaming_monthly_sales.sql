SELECT o.purchase_month, count(*) AS items_sold, CAST(sum(i.net_item_revenue) AS DECIMAL(38,2)) AS net_revenue
FROM stg_order_items AS i
JOIN stg_orders AS o ON o.order_id = i.order_id
WHERE o.is_delivered = 1
GROUP BY o.purchase_month
