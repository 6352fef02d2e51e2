SELECT ['month_category', 'month', 'category', 'total'][1 + grouping(order_month, product_category)]
           AS grain,
       order_month, product_category, count(*) AS total_orders,
       sum(quantity)::BIGINT AS total_units_sold, sum(total_amount) AS revenue,
       count(DISTINCT customer_id) AS unique_customers
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM valid_orders)
GROUP BY CUBE (order_month, product_category) HAVING count(*) > 0
