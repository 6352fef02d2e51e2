SELECT order_id, count(*) AS deliveries,
       count(DISTINCT (customer_id, product_name, quantity, unit_price, order_timestamp))
           AS versions,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       sum(if(quantity > 0 AND unit_price > 0, quantity * unit_price, 0)) AS counted_revenue
FROM order_feed WHERE order_id IS NOT NULL GROUP BY ALL HAVING deliveries > 1
