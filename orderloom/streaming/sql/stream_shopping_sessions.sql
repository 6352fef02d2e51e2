WITH paused AS (
    SELECT *, order_timestamp > lag(order_timestamp) OVER in_order + INTERVAL 30 MINUTES AS opens
    FROM valid_orders
    WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY order_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY order_timestamp) AS n
    FROM paused
)
SELECT customer_id, min(order_timestamp) AS session_start, max(order_timestamp) AS session_end,
       count(*) AS total_orders, sum(total_amount) AS revenue
FROM numbered GROUP BY customer_id, n
