-- The rule that decides each product name's category.
SELECT * FROM category_rules
WHERE product_name IS NOT NULL AND product_category IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY rule_id) = 1
