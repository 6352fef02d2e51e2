WITH daily AS (
    SELECT product_category, order_date, sum(total_amount) AS revenue
    FROM valid_orders WHERE order_date IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT product_category, today.order_date, today.order_date - earlier.order_date AS days_ago,
           earlier.revenue
    FROM daily AS today JOIN daily AS earlier USING (product_category)
    WHERE days_ago BETWEEN 0 AND 31
)
SELECT product_category, order_date,
       sum(if(days_ago = 0, revenue, 0)) AS daily_revenue,
       sum(if(days_ago < 7, revenue, 0)) AS revenue_7d,
       sum(if(days_ago < day(order_date), revenue, 0)) AS month_to_date,
       sum(if(days_ago = 7, revenue, 0)) AS week_ago_revenue
FROM pairs GROUP BY product_category, order_date
