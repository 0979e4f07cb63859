SELECT
    order_id, due, paid, CAST(paid - due AS DECIMAL(38,2)) AS difference,
    CASE
        WHEN due IS NULL THEN 'no_items'
        WHEN paid IS NULL THEN 'no_payment'
        WHEN paid - due = 0 THEN 'match'
        WHEN paid - due < 0 THEN 'underpaid'
        ELSE 'overpaid'
    END AS status
FROM (
    SELECT
        coalesce(i.order_id, p.order_id) AS order_id,
        CASE WHEN i.order_id IS NOT NULL
            THEN CAST(coalesce(i.net_item_revenue, 0) + coalesce(i.total_freight_value, 0) AS DECIMAL(38,2)) END AS due,
        p.total_payment_value AS paid
    FROM order_items_agg AS i
    FULL OUTER JOIN stg_order_payments AS p ON i.order_id = p.order_id
)
