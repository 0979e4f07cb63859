rows_ AS (
    SELECT o.customer_unique_id, o.purchase_month, o.net_item_revenue, a.cohort_month
    FROM fct_orders AS o
    JOIN customer_cohorts AS a ON a.customer_unique_id = o.customer_unique_id
    WHERE o.is_delivered = 1 AND o.purchase_month IS NOT NULL
)
SELECT
    purchase_month,
    count(DISTINCT customer_unique_id) AS active_customers,
    count(DISTINCT customer_unique_id) FILTER (WHERE purchase_month = cohort_month) AS new_customers,
    count(DISTINCT customer_unique_id) FILTER (WHERE purchase_month > cohort_month) AS returning_customers,
    CAST(sum(net_item_revenue) FILTER (WHERE purchase_month = cohort_month) AS DECIMAL(38,2)) AS new_net_revenue,
    CAST(sum(net_item_revenue) FILTER (WHERE purchase_month > cohort_month) AS DECIMAL(38,2)) AS returning_net_revenue
FROM rows_
GROUP BY purchase_month
