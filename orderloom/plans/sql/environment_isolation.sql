SELECT environment, order_date, count(*) AS total_orders, sum(total_amount) AS daily_revenue
FROM (SELECT *, unnest(if(order_date < '2025-01-01', ['prod'], ['prod', 'dev'])) AS environment
      FROM enriched_extract)
GROUP BY ALL
