-- Staging and mart relations in DuckDB SQL, over the raw tables registered
-- as views under their own names. Every query file in this folder is run
-- after these definitions. Ratios use integer arithmetic on HUGEINT so that
-- rounding is exact and half away from zero:
--   round(n / d, 2)       -> sign(N)*sign(D) * ((200 * |N| + |D|) // (2 * |D|)) cents
--   round(100 * n / d, 2) -> sign(N)*sign(D) * ((20000 * |N| + |D|) // (2 * |D|)) cents
-- where N and D are n and d scaled to integers in the same unit.
stg_orders AS (
    SELECT
        order_id,
        customer_id,
        order_status,
        order_purchase_timestamp,
        CAST(order_purchase_timestamp AS DATE) AS purchase_date,
        CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
        CAST(CASE WHEN order_status = 'delivered' THEN 1 ELSE 0 END AS INTEGER) AS is_delivered,
        CAST(CASE WHEN order_status = 'canceled' THEN 1 ELSE 0 END AS INTEGER) AS is_canceled
    FROM shop_orders
),
stg_customers AS (
    SELECT
        customer_id, customer_unique_id, customer_name, customer_gender, customer_age,
        CASE
            WHEN customer_age IS NULL THEN 'unknown'
            WHEN customer_age < 18 THEN 'under_18'
            WHEN customer_age <= 24 THEN '18_24'
            WHEN customer_age <= 34 THEN '25_34'
            WHEN customer_age <= 44 THEN '35_44'
            WHEN customer_age <= 54 THEN '45_54'
            ELSE '55_plus'
        END AS customer_age_group,
        customer_zip_code_prefix, customer_city, customer_state, customer_segment
    FROM customers
),
stg_sellers AS (
    SELECT
        seller_id, seller_company_name, seller_contact_name, seller_contact_gender, seller_contact_age,
        CASE
            WHEN seller_contact_age IS NULL THEN 'unknown'
            WHEN seller_contact_age < 18 THEN 'under_18'
            WHEN seller_contact_age <= 24 THEN '18_24'
            WHEN seller_contact_age <= 34 THEN '25_34'
            WHEN seller_contact_age <= 44 THEN '35_44'
            WHEN seller_contact_age <= 54 THEN '45_54'
            ELSE '55_plus'
        END AS seller_age_group,
        seller_zip_code_prefix, seller_city, seller_state
    FROM sellers
),
stg_order_items AS (
    SELECT
        *,
        CAST(round(price * discount_rate, 2) AS DECIMAL(20,2)) AS discount_amount,
        CAST(round(price * (1 - discount_rate), 2) AS DECIMAL(20,2)) AS net_item_revenue
    FROM order_items
),
stg_products AS (
    SELECT
        product_id, product_category_name, product_name, product_brand, product_weight_g,
        product_length_cm, product_height_cm, product_width_cm, cost, price,
        CAST(CAST(sign(g) * ((2 * abs(g) + 1000) // 2000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS product_weight_kg,
        CAST(CAST(sign(v) * ((2 * abs(v) + 10000) // 20000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS product_volume_cm3
    FROM (
        SELECT
            *,
            CAST(product_weight_g * 100 AS HUGEINT) AS g,
            CAST(product_length_cm * 100 AS HUGEINT) * CAST(product_height_cm * 100 AS HUGEINT)
                * CAST(product_width_cm * 100 AS HUGEINT) AS v
        FROM products
    )
),
stg_order_payments AS (
    SELECT
        order_id,
        count(*) AS payment_parts_count,
        CAST(sum(payment_value) AS DECIMAL(38,2)) AS total_payment_value,
        max(payment_installments) AS max_payment_installments
    FROM order_payments
    GROUP BY order_id
),
stg_order_reviews AS (
    SELECT
        review_id, order_id, review_score, review_comment_title, review_comment_message,
        review_creation_date, review_answer_timestamp, has_review_comment,
        CAST(CAST(sign(us) * ((2 * abs(us) + 864000000) // 1728000000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2))
            AS review_answer_days
    FROM (
        SELECT
            *,
            CAST(CASE WHEN review_comment_message IS NOT NULL AND trim(review_comment_message, ' ') <> '' THEN 1 ELSE 0 END
                AS INTEGER) AS has_review_comment,
            CAST(date_diff('microsecond', review_creation_date, review_answer_timestamp) AS HUGEINT) AS us
        FROM order_reviews
    )
),
stg_geolocation AS (
    SELECT
        zip_code_prefix,
        CAST(CAST(sign(s_lat) * ((2 * abs(s_lat) + n_lat) // nullif(2 * n_lat, 0)) AS DECIMAL(18,0)) * 0.00000001
            AS DECIMAL(20,8)) AS avg_lat,
        CAST(CAST(sign(s_lng) * ((2 * abs(s_lng) + n_lng) // nullif(2 * n_lng, 0)) AS DECIMAL(18,0)) * 0.00000001
            AS DECIMAL(20,8)) AS avg_lng,
        geolocation_city,
        geolocation_state
    FROM (
        SELECT
            zip_code_prefix,
            CAST(sum(geolocation_lat) * 100000000 AS HUGEINT) AS s_lat,
            CAST(count(geolocation_lat) AS HUGEINT) AS n_lat,
            CAST(sum(geolocation_lng) * 100000000 AS HUGEINT) AS s_lng,
            CAST(count(geolocation_lng) AS HUGEINT) AS n_lng,
            min(geolocation_city) AS geolocation_city,
            min(geolocation_state) AS geolocation_state
        FROM geolocation
        GROUP BY zip_code_prefix
    )
),
order_items_agg AS (
    SELECT
        order_id,
        count(*) AS items_count,
        count(DISTINCT product_id) AS products_count,
        count(DISTINCT seller_id) AS sellers_count,
        CAST(sum(price) AS DECIMAL(38,2)) AS gross_item_revenue,
        CAST(sum(discount_amount) AS DECIMAL(38,2)) AS total_discount_amount,
        CAST(sum(net_item_revenue) AS DECIMAL(38,2)) AS net_item_revenue,
        CAST(sum(freight_value) AS DECIMAL(38,2)) AS total_freight_value
    FROM stg_order_items
    GROUP BY order_id
),
fct_orders AS (
    SELECT
        o.order_id, o.customer_id, o.order_status, o.purchase_date, o.purchase_month, o.is_delivered, o.is_canceled,
        c.customer_unique_id, c.customer_age_group, c.customer_city, c.customer_state, c.customer_segment,
        i.items_count, i.products_count, i.sellers_count, i.gross_item_revenue, i.total_discount_amount,
        i.net_item_revenue, i.total_freight_value,
        p.payment_parts_count, p.total_payment_value, p.max_payment_installments,
        r.review_score, r.has_review_comment, r.review_answer_days,
        c.customer_zip_code_prefix AS _customer_zip_code_prefix
    FROM stg_orders AS o
    LEFT JOIN stg_customers AS c ON o.customer_id = c.customer_id
    LEFT JOIN order_items_agg AS i ON o.order_id = i.order_id
    LEFT JOIN stg_order_payments AS p ON o.order_id = p.order_id
    LEFT JOIN stg_order_reviews AS r ON o.order_id = r.order_id
),
fct_order_items AS (
    SELECT
        i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
        i.discount_rate, i.discount_amount, i.net_item_revenue,
        o.order_status, o.purchase_date, o.purchase_month, o.is_delivered, o.is_canceled,
        p.product_category_name, p.product_name, p.product_brand, p.cost, p.product_weight_kg, p.product_volume_cm3,
        s.seller_city, s.seller_state, s.seller_age_group,
        CAST(i.net_item_revenue - p.cost AS DECIMAL(20,2)) AS gross_profit,
        o.customer_id AS _customer_id
    FROM stg_order_items AS i
    LEFT JOIN stg_orders AS o ON i.order_id = o.order_id
    LEFT JOIN stg_products AS p ON i.product_id = p.product_id
    LEFT JOIN stg_sellers AS s ON i.seller_id = s.seller_id
),
dim_date AS (
    SELECT
        CAST(d AS DATE) AS date_day,
        CAST(year(d) AS INTEGER) AS year,
        CAST(month(d) AS INTEGER) AS month_number,
        rpad(monthname(d), 9, ' ') AS month_name,
        CAST(date_trunc('month', d) AS DATE) AS month_start,
        CAST(quarter(d) AS INTEGER) AS quarter,
        CAST(dayofweek(d) AS INTEGER) AS day_of_week
    FROM (
        SELECT unnest(generate_series(CAST(min(purchase_date) AS TIMESTAMP), CAST(max(purchase_date) AS TIMESTAMP),
            INTERVAL 1 DAY)) AS d
        FROM stg_orders
    )
    WHERE d IS NOT NULL
),
fct_customer_value AS (
    SELECT
        customer_unique_id,
        first_purchase_date,
        CAST(date_trunc('month', first_purchase_date) AS DATE) AS cohort_month,
        last_purchase_date,
        orders_count,
        CAST(CASE WHEN orders_count > 1 THEN 1 ELSE 0 END AS INTEGER) AS is_repeat_customer,
        CASE WHEN orders_count > 1 THEN 'repeat_customer' ELSE 'one_time_customer' END AS customer_type,
        CAST(date_diff('day', first_purchase_date, last_purchase_date) AS INTEGER) AS customer_lifetime_days,
        net_revenue,
        CAST(CAST(sign(n) * ((200 * abs(n) + d) // (2 * d)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS avg_order_value,
        customer_segment,
        customer_age_group,
        customer_state
    FROM (
        SELECT
            *,
            CAST(net_revenue * 100 AS HUGEINT) AS n,
            CAST(orders_count AS HUGEINT) * 100 AS d
        FROM (
            SELECT
                customer_unique_id,
                min(purchase_date) AS first_purchase_date,
                max(purchase_date) AS last_purchase_date,
                count(DISTINCT order_id) AS orders_count,
                CAST(sum(net_item_revenue) AS DECIMAL(38,2)) AS net_revenue,
                max(customer_segment) AS customer_segment,
                max(customer_age_group) AS customer_age_group,
                max(customer_state) AS customer_state
            FROM fct_orders
            WHERE is_delivered = 1 AND customer_unique_id IS NOT NULL
            GROUP BY customer_unique_id
        )
    )
),
customer_months AS (
    SELECT DISTINCT customer_unique_id, purchase_month AS order_month
    FROM fct_orders
    WHERE is_delivered = 1 AND customer_unique_id IS NOT NULL AND purchase_month IS NOT NULL
),
customer_cohorts AS (
    SELECT customer_unique_id, min(order_month) AS cohort_month
    FROM customer_months
    GROUP BY customer_unique_id
),
cohort_activity AS (
    SELECT
        m.customer_unique_id,
        c.cohort_month,
        m.order_month,
        CAST((year(m.order_month) - year(c.cohort_month)) * 12 + (month(m.order_month) - month(c.cohort_month))
            AS INTEGER) AS month_number
    FROM customer_months AS m
    JOIN customer_cohorts AS c ON m.customer_unique_id = c.customer_unique_id
),
fct_cohort_retention AS (
    SELECT
        cohort_month,
        month_number,
        active_customers,
        cohort_size,
        CAST(CAST((20000 * active_customers + cohort_size) // (2 * cohort_size) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(20,2)) AS retention_rate_pct
    FROM (
        SELECT
            r.cohort_month, r.month_number, r.active_customers,
            max(CASE WHEN r.month_number = 0 THEN r.active_customers END) OVER (PARTITION BY r.cohort_month) AS cohort_size
        FROM (
            SELECT cohort_month, month_number, count(*) AS active_customers
            FROM cohort_activity
            GROUP BY cohort_month, month_number
        ) AS r
    )
),
customer_value AS (
    SELECT
        customer_unique_id,
        first_purchase_date,
        last_purchase_date,
        orders_count,
        CAST(CASE WHEN orders_count > 1 THEN 1 ELSE 0 END AS INTEGER) AS is_repeat_customer,
        CAST(date_diff('day', first_purchase_date, last_purchase_date) AS INTEGER) AS customer_lifetime_days,
        net_revenue,
        CAST(CAST(sign(n) * ((200 * abs(n) + d) // (2 * d)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS avg_order_value
    FROM (
        SELECT *, CAST(net_revenue * 100 AS HUGEINT) AS n, CAST(orders_count AS HUGEINT) * 100 AS d
        FROM (
            SELECT
                customer_unique_id,
                min(purchase_date) AS first_purchase_date,
                max(purchase_date) AS last_purchase_date,
                count(DISTINCT order_id) AS orders_count,
                CAST(sum(net_item_revenue) AS DECIMAL(38,2)) AS net_revenue
            FROM fct_orders
            WHERE is_delivered = 1
            GROUP BY customer_unique_id
        )
    )
),
item_measures_by_month_category AS (
    SELECT
        purchase_month, product_category_name, items_sold, orders_count, net_revenue, gross_profit,
        CAST(CAST(sign(p) * sign(n) * ((20000 * abs(p) + abs(n)) // nullif(2 * abs(n), 0)) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(20,2)) AS gross_margin_pct,
        CAST(CAST(sign(n) * ((200 * abs(n) + k) // (2 * k)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS avg_item_revenue
    FROM (
        SELECT
            *,
            CAST(gross_profit * 100 AS HUGEINT) AS p,
            CAST(net_revenue * 100 AS HUGEINT) AS n,
            CAST(items_sold AS HUGEINT) * 100 AS k
        FROM (
            SELECT
                purchase_month,
                product_category_name,
                count(*) AS items_sold,
                count(DISTINCT order_id) AS orders_count,
                CAST(sum(net_item_revenue) AS DECIMAL(38,2)) AS net_revenue,
                CAST(sum(gross_profit) AS DECIMAL(38,2)) AS gross_profit
            FROM fct_order_items
            WHERE is_delivered = 1
            GROUP BY purchase_month, product_category_name
        )
    )
),
item_measures_by_category AS (
    SELECT
        product_category_name, items_sold, orders_count, net_revenue, gross_profit,
        CAST(CAST(sign(p) * sign(n) * ((20000 * abs(p) + abs(n)) // nullif(2 * abs(n), 0)) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(20,2)) AS gross_margin_pct,
        CAST(CAST(sign(n) * ((200 * abs(n) + k) // (2 * k)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS avg_item_revenue
    FROM (
        SELECT
            *,
            CAST(gross_profit * 100 AS HUGEINT) AS p,
            CAST(net_revenue * 100 AS HUGEINT) AS n,
            CAST(items_sold AS HUGEINT) * 100 AS k
        FROM (
            SELECT
                product_category_name,
                count(*) AS items_sold,
                count(DISTINCT order_id) AS orders_count,
                CAST(sum(net_item_revenue) AS DECIMAL(38,2)) AS net_revenue,
                CAST(sum(gross_profit) AS DECIMAL(38,2)) AS gross_profit
            FROM fct_order_items
            WHERE is_delivered = 1
            GROUP BY product_category_name
        )
    )
),
order_measures_by_month AS (
    SELECT
        purchase_month, total_orders, delivered_orders, canceled_orders,
        CAST(CAST((20000 * canceled_orders + total_orders) // nullif(2 * total_orders, 0) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(20,2)) AS cancellation_rate_pct,
        net_revenue, gross_item_revenue, total_discount_amount, total_freight_value,
        CAST(CAST(sign(n) * ((200 * abs(n) + k) // nullif(2 * k, 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS aov
    FROM (
        SELECT *, CAST(net_revenue * 100 AS HUGEINT) AS n, CAST(delivered_orders AS HUGEINT) * 100 AS k
        FROM (
            SELECT
                purchase_month,
                count(*) AS total_orders,
                count(*) FILTER (WHERE is_delivered = 1) AS delivered_orders,
                count(*) FILTER (WHERE is_canceled = 1) AS canceled_orders,
                CAST(sum(net_item_revenue) FILTER (WHERE is_delivered = 1) AS DECIMAL(38,2)) AS net_revenue,
                CAST(sum(gross_item_revenue) FILTER (WHERE is_delivered = 1) AS DECIMAL(38,2)) AS gross_item_revenue,
                CAST(sum(total_discount_amount) FILTER (WHERE is_delivered = 1) AS DECIMAL(38,2)) AS total_discount_amount,
                CAST(sum(total_freight_value) FILTER (WHERE is_delivered = 1) AS DECIMAL(38,2)) AS total_freight_value
            FROM fct_orders
            GROUP BY purchase_month
        )
    )
)
