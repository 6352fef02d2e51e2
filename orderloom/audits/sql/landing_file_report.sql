SELECT file_name,
       count(*) AS bronze_rows,
       count(*) FILTER (doc IS NULL
                        OR (order_id IS NULL AND (doc ->> 'order_id') IS NOT NULL)
                        OR (quantity IS NULL AND (doc ->> 'quantity') IS NOT NULL)
                        OR (unit_price IS NULL AND (doc ->> 'unit_price') IS NOT NULL))
                            AS bad_lines,
       count(*) FILTER (is_valid) AS silver_rows,
       count(*) FILTER (is_valid AND try_cast(
           regexp_extract(order_timestamp, '^(\d{4}-\d\d-\d\d)(\D|$)', 1) AS DATE) IS NULL
       ) AS undated_rows,
       coalesce(sum(quantity * unit_price) FILTER (is_valid), 0) AS revenue
FROM json_records GROUP BY file_name
