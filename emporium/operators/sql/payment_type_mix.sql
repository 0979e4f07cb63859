SELECT
    payment_type, payment_rows, orders_count, total_value,
    CAST(CAST(sign(CAST((total_value) * 100 AS HUGEINT)) * sign(CAST(sum(total_value) OVER () * 100 AS HUGEINT)) * ((20000 * abs(CAST((total_value) * 100 AS HUGEINT)) + abs(CAST(sum(total_value) OVER () * 100 AS HUGEINT))) // nullif(2 * abs(CAST(sum(total_value) OVER () * 100 AS HUGEINT)), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS value_share_pct,
    CAST(CAST(sign(inst) * sign(n_inst) * ((200 * abs(inst) + abs(n_inst)) // nullif(2 * abs(n_inst), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS avg_installments
FROM (
    SELECT
        payment_type,
        count(*) AS payment_rows,
        count(DISTINCT order_id) AS orders_count,
        CAST(sum(payment_value) AS DECIMAL(38,2)) AS total_value,
        CAST(sum(payment_installments) AS HUGEINT) AS inst,
        CAST(count(payment_installments) AS HUGEINT) AS n_inst
    FROM order_payments
    GROUP BY payment_type
)
