SELECT date_trunc('hour', order_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       product_category, count(*) AS total_orders, sum(quantity)::BIGINT AS units_sold,
       sum(total_amount) AS revenue
FROM valid_orders
WHERE arrived_at <= order_timestamp + INTERVAL 48 HOURS
GROUP BY ALL
