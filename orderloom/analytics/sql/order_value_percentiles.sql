SELECT product_category, count(*) AS total_orders, quantile_cont(total_amount, 0.5) AS p50,
       quantile_cont(total_amount, 0.9) AS p90, quantile_cont(total_amount, 0.99) AS p99
FROM valid_orders GROUP BY ALL
