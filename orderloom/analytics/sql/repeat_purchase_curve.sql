WITH customers AS (
    SELECT list_sort(list(order_date)) AS dates FROM customer_days GROUP BY customer_id
), durations AS (
    SELECT (coalesce(dates[2], (SELECT max(order_date) FROM customer_days)) - dates[1])::INTEGER
           AS days,
           len(dates) > 1 AS repeated
    FROM customers
), steps AS (
    SELECT days AS days_since_first,
           (SELECT count(*) FROM durations AS other WHERE other.days >= durations.days) AS at_risk,
           count(*) AS repeaters
    FROM durations WHERE repeated GROUP BY days
)
SELECT *, 1 - product(1 - repeaters / at_risk) OVER (ORDER BY days_since_first) AS repeat_share
FROM steps
