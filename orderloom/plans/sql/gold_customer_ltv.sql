SELECT customer_id, count(order_id) AS total_orders, sum(total_amount) AS lifetime_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       lifetime_value / nullif(total_orders, 0) AS avg_order_value
FROM enriched_feed GROUP BY customer_id
