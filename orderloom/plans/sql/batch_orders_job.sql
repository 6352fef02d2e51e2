WITH keyed AS (
    SELECT unnest(['gold_daily_revenue', 'gold_category_summary', 'gold_customer_ltv']) AS report,
           unnest([order_date::VARCHAR, product_category, customer_id]) AS group_key,
           total_amount
    FROM enriched_extract
    WHERE NOT EXISTS (FROM enriched_extract WHERE total_amount < 0)
)
SELECT report, group_key, count(*) AS total_orders, sum(total_amount) AS revenue
FROM keyed GROUP BY ALL
