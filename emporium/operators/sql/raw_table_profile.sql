-- Numbers are ordered by value, everything else as text; times carry six decimals.
profile_texts AS (
    SELECT 'shop_orders' AS table_name, column_name, shown
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM shop_orders) UNPIVOT INCLUDE NULLS (shown FOR column_name IN (*))
    UNION ALL
    SELECT 'order_items' AS table_name, column_name, shown
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM order_items) UNPIVOT INCLUDE NULLS (shown FOR column_name IN (*))
    UNION ALL
    SELECT 'order_payments' AS table_name, column_name, shown
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM order_payments) UNPIVOT INCLUDE NULLS (shown FOR column_name IN (*))
    UNION ALL
    SELECT 'order_reviews' AS table_name, column_name, shown
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM order_reviews) UNPIVOT INCLUDE NULLS (shown FOR column_name IN (*))
    UNION ALL
    SELECT 'customers' AS table_name, column_name, shown
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM customers) UNPIVOT INCLUDE NULLS (shown FOR column_name IN (*))
    UNION ALL
    SELECT 'products' AS table_name, column_name, shown
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM products) UNPIVOT INCLUDE NULLS (shown FOR column_name IN (*))
    UNION ALL
    SELECT 'sellers' AS table_name, column_name, shown
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM sellers) UNPIVOT INCLUDE NULLS (shown FOR column_name IN (*))
    UNION ALL
    SELECT 'geolocation' AS table_name, column_name, shown
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM geolocation) UNPIVOT INCLUDE NULLS (shown FOR column_name IN (*))
),
profile_values AS (
    SELECT
        table_name,
        column_name,
        CASE WHEN regexp_matches(column_name, '_(timestamp|at|date)$') AND length(shown) = 19 THEN shown || '.000000'
             WHEN regexp_matches(column_name, '_(timestamp|at|date)$') THEN rpad(shown, 26, '0') ELSE shown END AS value,
        CASE WHEN regexp_matches(column_name, '(^cost|price|_value|_rate|_item_id|_sequential|_installments|_score|_age|_g|_cm|_lat|_lng)$')
             THEN CAST(shown AS DECIMAL(18,8)) END AS number,
        count(*) AS n
    FROM profile_texts
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    CAST(sum(n) AS BIGINT) AS rows_count,
    CAST(coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS BIGINT) AS null_count,
    count(value) AS distinct_count,
    first(value ORDER BY number, value) FILTER (WHERE value IS NOT NULL) AS min_value,
    first(value ORDER BY number DESC, value DESC) FILTER (WHERE value IS NOT NULL) AS max_value,
    first(value ORDER BY n DESC, number, value) FILTER (WHERE value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (WHERE value IS NOT NULL), 0) AS top_count
FROM profile_values
GROUP BY table_name, column_name
