SELECT order_date,
       coalesce(sum(total_amount) FILTER (arrival_date <= order_date), 0) AS first_revenue,
       sum(total_amount) AS final_revenue,
       count(DISTINCT arrival_date) FILTER (arrival_date > order_date) AS restatements,
       max(arrival_date) FILTER (arrival_date > order_date) AS last_restated_on
FROM (SELECT *, (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_date FROM valid_orders)
WHERE order_date IS NOT NULL
GROUP BY order_date
