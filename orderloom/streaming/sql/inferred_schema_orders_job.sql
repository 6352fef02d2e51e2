WITH loads AS (
    SELECT *, landed_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AS late FROM json_values
), text_fields AS (
    SELECT field_name FROM loads WHERE late = (SELECT min(late) FROM loads) GROUP BY field_name
    HAVING coalesce(list(DISTINCT replace(value_kind, 'decimal', 'integer'))
                    FILTER (value_kind <> 'json_null'), [])
           NOT IN (['integer'], ['boolean'], ['object'], ['array'])
), numbers AS (
    SELECT customer_id, order_timestamp,
           if('order_id' IN (FROM text_fields),
              try_cast(regexp_extract(doc ->> 'order_id', '^[+-]?\d+$') AS BIGINT), order_id) AS id,
           if('quantity' IN (FROM text_fields),
              try_cast(regexp_extract(doc ->> 'quantity', '^[+-]?\d+$') AS BIGINT), quantity) AS n,
           if('unit_price' IN (FROM text_fields),
              try_cast(regexp_extract(doc ->> 'unit_price', '^[\d.eE+-]+$') AS DOUBLE), unit_price)
           AS price
    FROM json_records
)
SELECT try_cast(regexp_extract(order_timestamp, '^(\d{4}-\d\d-\d\d)(\D|$)', 1) AS DATE)
       AS order_date,
       count(*) AS total_orders, sum(n * price) AS daily_revenue, avg(n * price) AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers
FROM numbers WHERE id IS NOT NULL AND n > 0 AND price > 0 GROUP BY ALL
