WITH batch AS (
    SELECT order_date, count(*) AS n, sum(total_amount) AS total FROM enriched_extract GROUP BY ALL
), stream AS (
    SELECT order_date, count(*) AS n, sum(total_amount) AS total FROM valid_orders GROUP BY ALL
)
SELECT order_date, coalesce(batch.n, 0) AS batch_orders, coalesce(stream.n, 0) AS stream_orders,
       coalesce(batch.total, 0) AS batch_revenue, coalesce(stream.total, 0) AS stream_revenue,
       CASE WHEN stream.n IS NULL THEN 'batch_only'
            WHEN batch.n IS NULL THEN 'stream_only'
            WHEN batch.n = stream.n AND abs(batch.total - stream.total) < 0.005 THEN 'match'
            ELSE 'differs' END AS status
FROM batch FULL JOIN stream USING (order_date)
