SELECT try_cast(regexp_extract(order_timestamp, '^(\d{4}-\d\d-\d\d)(\D|$)', 1) AS DATE)
       AS order_date,
       count(*) AS total_orders, sum(quantity * unit_price) AS daily_revenue,
       avg(quantity * unit_price) AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers
FROM json_records WHERE is_valid GROUP BY ALL
