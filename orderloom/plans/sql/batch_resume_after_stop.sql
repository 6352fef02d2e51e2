WITH sizes AS (
    SELECT unnest([1, 2]) AS run_no, *
    FROM (SELECT count(*) AS orders, count(DISTINCT order_date) AS days,
                 count(DISTINCT product_category) AS categories,
                 count(DISTINCT customer_id) AS customers
          FROM enriched_extract WHERE order_date < '2025-01-01')
    UNION ALL
    SELECT 3, count(*), count(DISTINCT order_date), count(DISTINCT product_category),
           count(DISTINCT customer_id)
    FROM enriched_extract
)
SELECT run_no,
       unnest(['bronze_orders', 'silver_orders', 'gold_daily_revenue', 'gold_category_summary',
               'gold_customer_ltv']) AS table_name,
       unnest([if(run_no = 1, orders, (SELECT count(*) FROM order_extract)),
               orders, days, categories, customers]) AS row_count
FROM sizes
