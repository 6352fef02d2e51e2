WITH typed AS (
    SELECT *, CASE WHEN customer_id IS NULL THEN 'unknown'
                   WHEN order_date = min(order_date) OVER (PARTITION BY customer_id) THEN 'new'
                   ELSE 'returning' END AS customer_type
    FROM valid_orders WHERE order_date IS NOT NULL
)
SELECT order_date, customer_type, count(DISTINCT customer_id) AS customers,
       count(*) AS total_orders, sum(total_amount) AS revenue
FROM typed GROUP BY ALL
