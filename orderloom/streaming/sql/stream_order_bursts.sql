WITH windowed AS (
    SELECT *, to_timestamp(floor(epoch(order_timestamp) / 300) * 300 - unnest([0, 300]))
           AS window_start
    FROM order_feed
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_timestamp IS NOT NULL
)
SELECT customer_id, window_start, count(DISTINCT order_id) AS distinct_orders,
       min(order_timestamp) AS first_order_at, max(order_timestamp) AS last_order_at
FROM windowed GROUP BY ALL HAVING distinct_orders >= 5
