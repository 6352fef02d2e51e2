SELECT *
FROM (FROM order_feed UNION ALL BY NAME FROM order_extract)
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY arrived_at DESC NULLS LAST, order_timestamp DESC NULLS LAST, quantity DESC NULLS LAST,
             unit_price DESC NULLS LAST, customer_id DESC NULLS LAST, product_name DESC NULLS LAST
) = 1
