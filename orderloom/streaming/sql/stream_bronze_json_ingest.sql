SELECT order_id, customer_id, product_name, quantity, unit_price, order_timestamp,
       CASE WHEN doc IS NULL
              OR (order_id IS NULL AND (doc ->> 'order_id') IS NOT NULL)
              OR (quantity IS NULL AND (doc ->> 'quantity') IS NOT NULL)
              OR (unit_price IS NULL AND (doc ->> 'unit_price') IS NOT NULL)
            THEN raw_line END AS bad_line
FROM json_records
