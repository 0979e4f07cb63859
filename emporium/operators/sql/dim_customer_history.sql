seen AS (
    SELECT DISTINCT ON (customer_unique_id, order_purchase_timestamp)
        customer_unique_id, order_purchase_timestamp AS valid_from, customer_zip_code_prefix AS zip, customer_state AS state, customer_segment AS segment
    FROM shop_orders JOIN customers USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
    ORDER BY customer_unique_id, order_purchase_timestamp, zip DESC NULLS LAST, state DESC NULLS LAST, segment DESC NULLS LAST
),
runs AS (
    SELECT * FROM seen
    WINDOW w AS (PARTITION BY customer_unique_id ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1 OR (zip, state, segment) IS DISTINCT FROM (lag(zip) OVER w, lag(state) OVER w, lag(segment) OVER w)
)
SELECT
    customer_unique_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY valid_from) AS valid_to,
    zip AS customer_zip_code_prefix, state AS customer_state, segment AS customer_segment
FROM runs
