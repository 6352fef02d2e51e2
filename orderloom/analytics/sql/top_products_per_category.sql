WITH sales AS (
    SELECT product_months.*, coalesce(product_category, 'Other') AS product_category
    FROM product_months LEFT JOIN first_rules USING (product_name)
)
SELECT order_month, product_category,
       row_number() OVER (shelf ORDER BY round(revenue, 4) DESC, product_name)::INTEGER
           AS product_rank,
       product_name, units_sold, revenue, revenue / sum(revenue) OVER shelf AS revenue_share
FROM sales
WINDOW shelf AS (PARTITION BY order_month, product_category)
QUALIFY product_rank <= 5
