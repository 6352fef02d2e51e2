WITH scoped AS (
    SELECT 'all_files' AS inferred_from, * FROM json_values
    UNION ALL
    SELECT 'first_load', * FROM json_values WHERE landed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
)
SELECT inferred_from, field_name,
       CASE list_sort(list(DISTINCT value_kind) FILTER (value_kind <> 'json_null'))
           WHEN ['integer'] THEN 'bigint'
           WHEN ['decimal'] THEN 'double'
           WHEN ['decimal', 'integer'] THEN 'double'
           WHEN ['boolean'] THEN 'boolean'
           WHEN ['object'] THEN 'struct'
           WHEN ['array'] THEN 'array'
           ELSE 'string' END AS data_type
FROM scoped GROUP BY inferred_from, field_name
