WITH customers AS (
    SELECT customer_id, (DATE '2025-07-01' - max(order_date))::INTEGER AS recency_days,
           count(*) AS total_orders, round(sum(total_amount), 4) AS lifetime_value,
           count(*) OVER () AS n
    FROM valid_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // n)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY lifetime_value) - 1) // n)::INTEGER AS monetary_score
FROM customers
