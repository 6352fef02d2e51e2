WITH medians AS (
    SELECT product_name, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM valid_orders GROUP BY product_name
)
SELECT order_id, product_name, unit_price, median_price,
       CASE WHEN unit_price > 10 * median_price THEN 'high'
            WHEN median_price > 10 * unit_price THEN 'low' END AS direction
FROM valid_orders JOIN medians USING (product_name)
WHERE direction IS NOT NULL
