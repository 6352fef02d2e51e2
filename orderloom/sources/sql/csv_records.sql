-- Every CSV line that is neither empty nor a header: its fields, and their values where they fit.
WITH split AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|([^",][^,]*)?),){6}') THEN
               [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
                FOR f IN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|([^",][^,]*)?),', 1)]
           END AS fields
    FROM order_csv_lines
    WHERE raw_line
        NOT IN ('', 'order_id,customer_id,product_name,quantity,unit_price,order_timestamp')
), typed AS (
    SELECT *,
           try_cast(regexp_extract(fields[1], '^[+-]?\d+$') AS BIGINT) AS order_id,
           nullif(fields[2], '') AS customer_id,
           nullif(fields[3], '') AS product_name,
           try_cast(regexp_extract(fields[4], '^[+-]?\d+$') AS INTEGER) AS quantity,
           try_cast(regexp_extract(fields[5], '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE) AS unit_price,
           try_strptime(regexp_extract(fields[6], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                        '%Y-%m-%d %H:%M:%S') AS order_timestamp
    FROM split
)
SELECT *,
       list_position([order_id IS NULL, customer_id IS NULL, product_name IS NULL, quantity IS NULL,
                      unit_price IS NULL, order_timestamp IS NULL], true) AS first_without_value
FROM typed
