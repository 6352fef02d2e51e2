WITH judged AS (
    SELECT (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_date,
           unnest(['valid_order_id', 'valid_quantity', 'valid_price', 'all_rules']) AS rule_name,
           unnest([order_id IS NOT NULL, quantity > 0, unit_price > 0,
                   order_id IS NOT NULL AND quantity > 0 AND unit_price > 0]) AS holds
    FROM order_feed
)
SELECT arrival_date, rule_name, count(*) FILTER (holds) AS passed_rows,
       count(*) FILTER (holds IS NOT TRUE) AS failed_rows
FROM judged GROUP BY ALL
