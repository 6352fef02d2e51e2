WITH visible AS (
    SELECT *, unnest(CASE WHEN arrived_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN [1, 2, 3]
                          WHEN arrived_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN [2, 3]
                          ELSE [3] END) AS refresh_no
    FROM valid_orders
)
SELECT refresh_no, order_date, count(*) AS total_orders, sum(total_amount) AS daily_revenue,
       avg(total_amount) AS avg_order_value, count(DISTINCT customer_id) AS unique_customers
FROM visible GROUP BY ALL
