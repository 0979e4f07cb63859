base AS (
    SELECT
        customer_unique_id,
        CAST(date_diff('day', last_purchase_date, max(last_purchase_date) OVER ()) AS INTEGER) AS recency_days,
        orders_count AS frequency,
        net_revenue AS monetary
    FROM fct_customer_value
),
ranked AS (
    SELECT
        *,
        count(*) OVER () AS n,
        CASE WHEN recency_days IS NULL THEN 0 ELSE rank() OVER (ORDER BY recency_days DESC NULLS LAST) - 1 END AS r_lower,
        rank() OVER (ORDER BY frequency ASC) - 1 AS f_lower,
        rank() OVER (ORDER BY monetary ASC NULLS FIRST) - 1 AS m_lower
    FROM base
)
SELECT
    customer_unique_id, recency_days, frequency, monetary,
    CAST(1 + (5 * r_lower) // n AS INTEGER) AS r_score,
    CAST(1 + (5 * f_lower) // n AS INTEGER) AS f_score,
    CAST(1 + (5 * m_lower) // n AS INTEGER) AS m_score,
    CAST(1 + (5 * r_lower) // n AS VARCHAR) || CAST(1 + (5 * f_lower) // n AS VARCHAR)
        || CAST(1 + (5 * m_lower) // n AS VARCHAR) AS rfm_code
FROM ranked
