SELECT 'bronze_orders_stream' AS table_name, 'Raw orders ingested from source' AS table_comment,
       'bronze' AS quality, count(*) AS row_count
FROM order_feed
UNION ALL
SELECT 'silver_orders_cleaned', 'Cleaned orders with quality constraints', 'silver', count(*)
FROM valid_orders
UNION ALL
SELECT 'gold_daily_revenue_stream', 'Daily revenue aggregation for reporting', 'gold', count(*)
FROM (SELECT DISTINCT order_date FROM valid_orders)
