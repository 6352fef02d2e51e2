WITH unambiguous AS (
    SELECT * FROM (SELECT DISTINCT * FROM enriched_extract)
    QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), silver AS (
    SELECT order_date, customer_id, total_amount, false AS recovered FROM valid_orders
    UNION ALL
    SELECT order_date, customer_id, total_amount, true
    FROM unambiguous SEMI JOIN order_feed USING (order_id) ANTI JOIN valid_orders USING (order_id)
    WHERE quantity > 0 AND unit_price > 0
)
SELECT order_date, count(*) AS total_orders, sum(total_amount) AS daily_revenue,
       avg(total_amount) AS avg_order_value, count(DISTINCT customer_id) AS unique_customers,
       count(*) FILTER (recovered) AS recovered_orders,
       sum(if(recovered, total_amount, 0)) AS recovered_revenue
FROM silver GROUP BY ALL
