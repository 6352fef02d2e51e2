WITH weeks AS (
    SELECT product_name, ln(sum(quantity)) AS y,
           list_sort(list(unit_price))[(count(*) + 1) // 2] AS price
    FROM valid_orders WHERE product_name IS NOT NULL AND order_date IS NOT NULL
    GROUP BY product_name, date_trunc('week', order_date)
), centred AS (
    SELECT *, ln(price) AS x, x - avg(x) OVER (PARTITION BY product_name) AS dx FROM weeks
)
SELECT product_name, count(*) AS weeks_sold, sum(dx * y) / sum(dx * dx) AS elasticity,
       avg(y) - elasticity * avg(x) AS intercept
FROM centred GROUP BY product_name HAVING count(*) >= 10 AND max(price) > 1.01 * min(price)
