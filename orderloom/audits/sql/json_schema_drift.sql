SELECT date_trunc('month', landed_at AT TIME ZONE 'UTC')::DATE AS landing_month,
       field_name, value_kind, count(*) AS line_count,
       row_number() OVER (PARTITION BY field_name, value_kind ORDER BY landing_month) = 1 AS is_new
FROM json_values GROUP BY landing_month, field_name, value_kind
