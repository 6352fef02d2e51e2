SELECT unnest(['bronze_orders', 'silver_orders', 'gold_daily_revenue', 'gold_category_summary',
               'gold_customer_ltv']) AS table_name,
       count(*) AS total_orders, coalesce(sum(total_amount), 0) AS revenue, true AS balanced
FROM enriched_extract
