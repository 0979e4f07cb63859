person_orders AS (
    SELECT customer_unique_id, order_id, min(purchase_date) AS purchase_date
    FROM fct_orders
    WHERE is_delivered = 1 AND customer_unique_id IS NOT NULL AND purchase_date IS NOT NULL
    GROUP BY 1, 2
),
numbered AS (
    SELECT
        customer_unique_id, order_id,
        row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchase_date, order_id) AS n
    FROM person_orders
),
order_categories AS (
    SELECT DISTINCT order_id, product_category_name
    FROM fct_order_items
    WHERE is_delivered = 1 AND product_category_name IS NOT NULL
),
first_categories AS (
    SELECT f.customer_unique_id, c.product_category_name
    FROM numbered AS f
    JOIN order_categories AS c ON c.order_id = f.order_id
    WHERE f.n = 1 AND f.customer_unique_id IN (SELECT customer_unique_id FROM numbered WHERE n = 2)
),
second_categories AS (
    SELECT s.customer_unique_id, c.product_category_name
    FROM numbered AS s
    JOIN order_categories AS c ON c.order_id = s.order_id
    WHERE s.n = 2
),
per_category AS (
    SELECT
        f.product_category_name,
        count(*) AS repeat_customers,
        count(*) FILTER (WHERE EXISTS (
            SELECT 1 FROM second_categories AS s
            WHERE s.customer_unique_id = f.customer_unique_id AND s.product_category_name = f.product_category_name
        )) AS stayed
    FROM first_categories AS f
    GROUP BY 1
)
SELECT
    product_category_name, repeat_customers, stayed,
    CAST(CAST(sign(stayed) * sign(repeat_customers) * ((20000 * abs(stayed) + abs(repeat_customers)) // nullif(2 * abs(repeat_customers), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS stay_share_pct
FROM per_category
