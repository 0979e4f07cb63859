person_orders AS (
    SELECT customer_unique_id, order_id, min(purchase_date) AS purchase_date
    FROM fct_orders
    WHERE is_delivered = 1 AND customer_unique_id IS NOT NULL AND purchase_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    customer_unique_id, order_id, purchase_date,
    CAST(row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchase_date, order_id) AS INTEGER) AS order_sequence,
    CAST(date_diff('day', lag(purchase_date) OVER (PARTITION BY customer_unique_id ORDER BY purchase_date, order_id),
        purchase_date) AS INTEGER) AS days_since_previous
FROM person_orders
