bought AS (
    SELECT DISTINCT customer_unique_id AS person, product_id
    FROM shop_orders JOIN customers USING (customer_id) JOIN order_items USING (order_id)
    WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL AND product_id IS NOT NULL
),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS other, count(*) AS shared
    FROM bought AS a JOIN bought AS b ON a.person = b.person AND a.product_id <> b.product_id GROUP BY ALL HAVING count(*) >= 2
),
rated AS (
    SELECT p.*, shared / (x.n + y.n - shared) AS similarity
    FROM pairs AS p JOIN buyers AS x ON x.product_id = p.product_id JOIN buyers AS y ON y.product_id = other
)
SELECT
    product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, shared DESC, other) AS INTEGER) AS recommendation_rank,
    other AS recommended_product_id, shared AS shared_buyers, similarity
FROM rated
QUALIFY recommendation_rank <= 10
