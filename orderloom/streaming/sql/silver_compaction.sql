SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS total_orders,
       count(DISTINCT order_id) AS distinct_orders, sum(total_amount) AS revenue
FROM valid_orders GROUP BY ALL
