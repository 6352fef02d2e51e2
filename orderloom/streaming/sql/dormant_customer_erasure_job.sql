WITH marked AS (
    SELECT *, arrived_at < TIMESTAMPTZ '2025-04-01 00:00:00+00' AS early,
           order_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AS is_valid
    FROM enriched_feed
), judged AS (
    SELECT *, early AND max(arrived_at) FILTER (early) OVER (PARTITION BY customer_id)
                        < TIMESTAMPTZ '2024-04-01 00:00:00+00' AS erased
    FROM marked
)
SELECT if(erased, NULL, customer_id) AS customer_id, count(*) AS bronze_rows,
       count(*) FILTER (is_valid) AS silver_rows,
       sum(total_amount) FILTER (is_valid) AS lifetime_value,
       min(order_date) FILTER (is_valid) AS first_order_date
FROM judged GROUP BY 1
