per_product AS (
    SELECT
        purchase_month, product_id,
        max(product_name) AS product_name,
        CAST(sum(net_item_revenue) AS DECIMAL(38,2)) AS net_revenue,
        count(*) AS items_sold
    FROM fct_order_items
    WHERE is_delivered = 1 AND purchase_month IS NOT NULL AND product_id IS NOT NULL
    GROUP BY 1, 2
    HAVING sum(net_item_revenue) IS NOT NULL
)
SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY purchase_month ORDER BY net_revenue DESC) AS INTEGER) AS product_rank
    FROM per_product
)
WHERE product_rank <= 10
