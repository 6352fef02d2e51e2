SELECT customer_id, count(*) AS total_orders, sum(total_amount) AS lifetime_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       avg(total_amount) AS avg_order_value
FROM valid_orders GROUP BY ALL
