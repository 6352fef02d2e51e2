SELECT ordered_on + days_later::INTEGER AS order_date,
       count(DISTINCT customer_id) FILTER (days_later = 0) AS customers_1d,
       count(DISTINCT customer_id) FILTER (days_later < 7) AS customers_7d,
       count(DISTINCT customer_id) AS customers_30d
FROM (SELECT customer_id, order_date AS ordered_on, unnest(range(30)) AS days_later
      FROM customer_days)
GROUP BY ALL HAVING customers_1d > 0
