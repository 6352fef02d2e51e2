SELECT customer_id,
       sum(if(product_category = 'Computing', total_amount, 0)) AS computing_spend,
       sum(if(product_category = 'Peripherals', total_amount, 0)) AS peripherals_spend,
       sum(if(product_category = 'Accessories', total_amount, 0)) AS accessories_spend,
       sum(if(product_category = 'Other', total_amount, 0)) AS other_spend,
       CASE round(greatest(computing_spend, peripherals_spend, accessories_spend, other_spend), 4)
           WHEN round(accessories_spend, 4) THEN 'Accessories'
           WHEN round(computing_spend, 4) THEN 'Computing'
           WHEN round(other_spend, 4) THEN 'Other'
           ELSE 'Peripherals' END AS top_category
FROM valid_orders GROUP BY customer_id
