WITH cells AS (
    SELECT unnest(['customer_id', 'product_name']) AS key_column,
           unnest([customer_id, product_name]) AS key_value
    FROM order_feed
)
SELECT key_column, key_value, count(*) AS approx_rows
FROM cells WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(*) * 500 >= (SELECT count(*) FROM order_feed)
