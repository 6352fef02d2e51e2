SELECT isodow(order_date)::INTEGER AS order_weekday,
       hour(order_timestamp AT TIME ZONE 'UTC')::INTEGER AS order_hour,
       count(*) AS total_orders, sum(total_amount) AS revenue, avg(total_amount) AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers
FROM enriched_extract GROUP BY ALL
