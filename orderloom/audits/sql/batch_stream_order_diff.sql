WITH sides AS (
    SELECT *, 'batch' AS side FROM order_extract
    UNION ALL BY NAME
    SELECT *, 'stream' AS side FROM valid_orders
), counted AS (
    SELECT order_id, customer_id, product_name, quantity, unit_price, order_timestamp,
           count(*) FILTER (side = 'batch') AS batch_copies,
           count(*) FILTER (side = 'stream') AS stream_copies
    FROM sides GROUP BY ALL
)
SELECT *,
       CASE WHEN batch_copies > 0 AND stream_copies > 0 THEN 'copies'
            WHEN sum(stream_copies) OVER same_id = 0 THEN 'batch_only'
            WHEN sum(batch_copies) OVER same_id = 0 THEN 'stream_only'
            ELSE 'changed' END AS difference
FROM counted
WINDOW same_id AS (PARTITION BY order_id)
QUALIFY batch_copies <> stream_copies
