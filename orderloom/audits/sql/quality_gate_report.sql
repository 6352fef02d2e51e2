WITH orders AS (
    SELECT 'order_extract' AS source_table, * FROM order_extract
    UNION ALL BY NAME
    SELECT 'order_feed' AS source_table, * FROM order_feed
), counted AS (
    SELECT name, count(source_table) AS rows_checked,
           count(source_table) FILTER (order_id IS NULL) AS null_ids,
           count(source_table) FILTER (quantity * unit_price < 0) AS negative,
           count(source_table) FILTER (
               order_id IS NULL OR customer_id IS NULL OR product_name IS NULL
               OR quantity IS NULL OR unit_price IS NULL OR order_timestamp IS NULL) AS incomplete
    FROM (VALUES ('order_extract'), ('order_feed')) AS sources(name)
    LEFT JOIN orders ON name = source_table
    GROUP BY name
), checks AS (
    SELECT name AS source_table,
           unnest(['not_empty', 'null_order_id', 'negative_amount', 'required_fields'])
               AS check_name,
           rows_checked,
           unnest([(rows_checked = 0)::BIGINT, null_ids, negative, incomplete]) AS violations
    FROM counted
)
SELECT *, violations = 0 AS passed FROM checks
