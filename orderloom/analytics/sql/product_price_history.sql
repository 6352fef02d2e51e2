WITH days AS (
    SELECT product_name, order_date, unit_price
    FROM valid_orders WHERE product_name IS NOT NULL AND order_date IS NOT NULL
    GROUP BY product_name, order_date, unit_price
    QUALIFY row_number() OVER (
        PARTITION BY product_name, order_date ORDER BY count(*) DESC, unit_price DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY order_date)
              - row_number() OVER (PARTITION BY product_name, unit_price ORDER BY order_date) AS run
    FROM days
)
SELECT product_name, min(order_date) AS valid_from,
       lead(valid_from) OVER (PARTITION BY product_name ORDER BY valid_from) AS valid_to,
       unit_price, count(*) AS selling_days
FROM runs GROUP BY product_name, unit_price, run
