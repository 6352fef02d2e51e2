-- The order fields of every JSON line, null where a value has the wrong type.
WITH decoded AS (
    SELECT *,
           try_cast(regexp_extract((doc -> 'order_id')::VARCHAR, '^-?\d+$') AS BIGINT) AS order_id,
           doc ->> 'customer_id' AS customer_id,
           doc ->> 'product_name' AS product_name,
           try_cast(regexp_extract((doc -> 'quantity')::VARCHAR, '^-?\d+$') AS BIGINT) AS quantity,
           try_cast((doc -> 'unit_price')::VARCHAR || '' AS DOUBLE) AS unit_price,
           doc ->> 'order_timestamp' AS order_timestamp
    FROM json_lines
)
SELECT *, order_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AS is_valid FROM decoded
