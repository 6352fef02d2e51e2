WITH streamed AS (
    SELECT *, arrived_at < TIMESTAMPTZ '2024-12-01 00:00:00+00' AS early,
           coalesce(order_date BETWEEN '2024-11-01' AND '2024-12-31', false) AS in_range
    FROM valid_orders
), restated AS (
    SELECT * FROM enriched_extract
    WHERE quantity > 0 AND unit_price > 0 AND order_date BETWEEN '2024-11-01' AND '2024-12-31'
), counted AS (
    SELECT order_date, customer_id, total_amount,
           CASE WHEN early THEN if(in_range, [1], [1, 2, 3, 4])
                WHEN in_range AND order_id IN (SELECT order_id FROM restated) THEN []
                ELSE [4] END AS steps
    FROM streamed
    UNION ALL
    SELECT order_date, customer_id, total_amount, [2, 3, 4] FROM restated
)
SELECT step_no, order_date, count(*) AS total_orders, sum(total_amount) AS daily_revenue,
       avg(total_amount) AS avg_order_value, count(DISTINCT customer_id) AS unique_customers
FROM counted, unnest(steps) AS each_step(step_no) GROUP BY ALL
