SELECT order_id, customer_id, order_timestamp, total_amount,
       count(*) OVER in_order AS orders_so_far, sum(total_amount) OVER in_order AS value_so_far,
       max(order_timestamp) OVER (in_order GROUPS BETWEEN 1 PRECEDING AND 1 PRECEDING)
           AS previous_order_at
FROM valid_orders WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
WINDOW in_order AS (PARTITION BY customer_id ORDER BY order_timestamp)
