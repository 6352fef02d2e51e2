SELECT order_date, count(order_id) AS total_orders, sum(total_amount) AS daily_revenue,
       avg(total_amount) AS avg_order_value, count(DISTINCT customer_id) AS unique_customers
FROM enriched_feed GROUP BY ALL
