WITH silvers AS (
    SELECT product_name, total_amount, true AS in_batch FROM enriched_extract
    UNION ALL
    SELECT product_name, total_amount, false FROM valid_orders
)
SELECT product_name, coalesce(product_category, 'Other') AS product_category,
       count(*) FILTER (in_batch) AS batch_orders, count(*) FILTER (NOT in_batch) AS stream_orders,
       sum(if(in_batch, total_amount, 0)) AS batch_revenue,
       sum(if(in_batch, 0, total_amount)) AS stream_revenue
FROM silvers LEFT JOIN first_rules USING (product_name) GROUP BY ALL
