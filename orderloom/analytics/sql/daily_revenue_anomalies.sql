WITH daily AS (
    SELECT order_date, sum(total_amount) AS revenue FROM valid_orders GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
           AS order_date
    FROM daily
), filled AS (
    SELECT order_date, coalesce(revenue, 0) AS daily_revenue
    FROM calendar LEFT JOIN daily USING (order_date)
), compared AS (
    SELECT *, list_sort([lag(daily_revenue, 7, 0) OVER days, lag(daily_revenue, 14, 0) OVER days,
                         lag(daily_revenue, 21, 0) OVER days, lag(daily_revenue, 28, 0) OVER days])
              AS earlier
    FROM filled WINDOW days AS (ORDER BY order_date)
)
SELECT order_date, daily_revenue, (earlier[2] + earlier[3]) / 2 AS baseline,
       CASE WHEN daily_revenue > 2 * baseline THEN 'spike'
            WHEN daily_revenue < baseline / 2 THEN 'drop' END AS direction
FROM compared WHERE baseline > 0 AND direction IS NOT NULL
