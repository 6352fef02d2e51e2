-- Units and revenue of each named product in each month.
SELECT product_name, date_trunc('month', order_date)::DATE AS order_month,
       sum(quantity)::BIGINT AS units_sold, sum(total_amount) AS revenue
FROM valid_orders WHERE product_name IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
