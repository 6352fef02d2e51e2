SELECT DISTINCT order_id, customer_id, product_name, quantity, unit_price, order_timestamp
FROM valid_orders
