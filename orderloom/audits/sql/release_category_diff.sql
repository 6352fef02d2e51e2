SELECT orders.product_category AS old_category,
       coalesce(first_rules.product_category, 'Other') AS new_category,
       count(DISTINCT product_name) AS products, count(*) AS total_orders,
       sum(total_amount) AS revenue
FROM enriched_extract AS orders LEFT JOIN first_rules USING (product_name)
GROUP BY ALL
