WITH accepted AS (
    SELECT customer_id, quantity * unit_price AS amount, order_timestamp::DATE AS order_date
    FROM csv_records WHERE first_without_value IS NULL
)
SELECT customer_id, count(*) AS total_orders, sum(amount) AS lifetime_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       avg(amount) AS avg_order_value
FROM accepted
WHERE NOT EXISTS (FROM accepted WHERE amount < 0)
GROUP BY ALL
