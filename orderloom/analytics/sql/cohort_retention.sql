WITH orders AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
           AS cohort_month
    FROM valid_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM orders GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, sum(total_amount) AS revenue,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size
           AS value_per_customer
FROM orders JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
