SELECT order_id, customer_id, product_name, quantity, unit_price,
       order_timestamp AT TIME ZONE 'UTC' AS order_timestamp
FROM csv_records WHERE first_without_value IS NULL
