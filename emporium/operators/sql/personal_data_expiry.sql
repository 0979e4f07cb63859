-- A record without a person id stands for a person of its own.
SELECT
    customer_id,
    customer_unique_id,
    CASE WHEN active THEN customer_name END AS customer_name,
    CASE WHEN active THEN customer_gender END AS customer_gender,
    CASE WHEN active THEN customer_age END AS customer_age,
    CASE WHEN active THEN customer_zip_code_prefix END AS customer_zip_code_prefix,
    CASE WHEN active THEN customer_city END AS customer_city,
    customer_state,
    customer_segment
FROM (
    SELECT
        *,
        bool_or(customer_id IN (
            SELECT customer_id FROM shop_orders
            WHERE customer_id IS NOT NULL
              AND CAST(order_purchase_timestamp AS DATE) >= (SELECT CAST(max(order_purchase_timestamp) AS DATE) - 1095 FROM shop_orders)
        )) OVER (PARTITION BY customer_unique_id, CASE WHEN customer_unique_id IS NULL THEN customer_id END) AS active
    FROM customers
)
