WITH now AS (
    SELECT *, revenue / units_sold AS price FROM product_months
), was AS (
    SELECT * REPLACE ((order_month + INTERVAL 1 MONTH)::DATE AS order_month) FROM now
)
SELECT order_month, sum(was.revenue) AS previous_revenue,
       coalesce(sum((now.price - was.price) * now.units_sold), 0) AS price_effect,
       coalesce(sum((now.units_sold - was.units_sold) * was.price), 0) AS volume_effect,
       sum(if(was.revenue IS NULL, now.revenue, 0)) AS new_revenue,
       sum(if(now.revenue IS NULL, was.revenue, 0)) AS lost_revenue,
       sum(now.revenue) AS revenue
FROM now FULL JOIN was USING (product_name, order_month)
GROUP BY order_month HAVING count(now.revenue) > 0 AND count(was.revenue) > 0
