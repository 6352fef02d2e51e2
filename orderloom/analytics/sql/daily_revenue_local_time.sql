SELECT (order_timestamp AT TIME ZONE 'America/Los_Angeles')::DATE AS local_date,
       count(*) AS total_orders, sum(total_amount) AS daily_revenue,
       avg(total_amount) AS avg_order_value, count(DISTINCT customer_id) AS unique_customers
FROM valid_orders GROUP BY ALL
