-- The distinct days on which each known customer placed a valid order.
SELECT DISTINCT customer_id, order_date
FROM valid_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
