-- Every record reaches the first record with its person id, and the first one with its name and zip prefix.
identity_hubs AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY customer_unique_id) AS b FROM customers WHERE customer_unique_id IS NOT NULL
    UNION
    SELECT customer_id, min(customer_id) OVER (PARTITION BY customer_name, customer_zip_code_prefix) FROM customers
    WHERE trim(customer_name, ' ') <> '' AND trim(customer_zip_code_prefix, ' ') <> ''
),
identity_persons AS (
    WITH RECURSIVE steps AS (SELECT a, b FROM identity_hubs UNION SELECT b, a FROM identity_hubs),
    reached AS (
        SELECT DISTINCT customer_id, customer_id AS other FROM customers
        UNION
        SELECT r.customer_id, s.b FROM reached AS r JOIN steps AS s ON r.other = s.a
    )
    SELECT customer_id, min(other) AS person_id FROM reached GROUP BY customer_id
)
SELECT p.customer_id, p.person_id, n.person_records, n.known_ids
FROM identity_persons AS p
JOIN (
    SELECT person_id, count(DISTINCT customer_id) AS person_records, count(DISTINCT customer_unique_id) AS known_ids
    FROM identity_persons JOIN customers USING (customer_id)
    GROUP BY person_id
) AS n ON p.person_id = n.person_id
