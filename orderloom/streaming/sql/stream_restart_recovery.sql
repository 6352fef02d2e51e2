WITH counts AS (
    SELECT count(*) AS all_lines, count(*) FILTER (early) AS early_lines,
           count(*) FILTER (is_valid) AS all_valid,
           count(*) FILTER (is_valid AND early) AS early_valid
    FROM (SELECT *, landed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' AS early FROM json_records)
)
SELECT unnest([1, 2, 3, 4]) AS refresh_no,
       unnest([early_lines, early_lines, all_lines, all_lines]) AS bronze_rows,
       unnest([early_valid, early_valid, early_valid, all_valid]) AS silver_rows,
       unnest([early_valid, early_valid, early_valid, all_valid]) AS gold_orders
FROM counts
