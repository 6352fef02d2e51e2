WITH marked AS (
    SELECT order_date, total_amount,
           row_number() OVER (PARTITION BY order_id, customer_id, product_name, quantity,
                                           unit_price, order_timestamp) = 1 AS is_first_copy,
           row_number() OVER (PARTITION BY order_id
                              ORDER BY arrived_at DESC, order_timestamp DESC NULLS LAST,
                                       quantity DESC, unit_price DESC) = 1 AS is_newest
    FROM valid_orders
)
SELECT order_date,
       count(*) AS reported_orders,
       sum(total_amount) AS reported_revenue,
       count(*) FILTER (is_first_copy) AS distinct_orders,
       sum(total_amount) FILTER (is_first_copy) AS distinct_revenue,
       count(*) FILTER (is_newest) AS current_orders,
       coalesce(sum(total_amount) FILTER (is_newest), 0) AS current_revenue
FROM marked GROUP BY order_date
