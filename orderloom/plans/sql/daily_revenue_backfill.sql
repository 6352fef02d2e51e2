WITH sourced AS (
    SELECT 'order_feed' AS source_table, order_date, customer_id, total_amount
    FROM valid_orders
    WHERE order_date IS NULL OR order_date NOT BETWEEN '2024-11-01' AND '2024-12-31'
    UNION ALL
    SELECT 'order_extract', order_date, customer_id, total_amount
    FROM enriched_extract
    WHERE quantity > 0 AND unit_price > 0 AND order_date BETWEEN '2024-11-01' AND '2024-12-31'
)
SELECT order_date, source_table, count(*) AS total_orders, sum(total_amount) AS daily_revenue,
       count(DISTINCT customer_id) AS unique_customers
FROM sourced GROUP BY ALL
