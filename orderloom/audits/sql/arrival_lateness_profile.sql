SELECT ((arrived_at AT TIME ZONE 'UTC')::DATE - order_date)::INTEGER AS days_late,
       count(*) AS total_orders, sum(total_amount) AS revenue,
       sum(revenue) OVER (ORDER BY days_late) / sum(revenue) OVER () AS cumulative_share
FROM valid_orders WHERE order_date IS NOT NULL GROUP BY days_late
