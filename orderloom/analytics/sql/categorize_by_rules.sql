SELECT order_id, product_name, coalesce(product_category, 'Other') AS product_category, rule_id
FROM order_feed LEFT JOIN first_rules USING (product_name)
