WITH bought AS (
    SELECT customer_id, product_name, count(*) OVER (PARTITION BY product_name) AS buyers
    FROM valid_orders WHERE customer_id IS NOT NULL AND product_name IS NOT NULL
    GROUP BY customer_id, product_name
)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS both_buyers,
       a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) * (SELECT count(DISTINCT customer_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought AS a
JOIN bought AS b ON a.customer_id = b.customer_id AND a.product_name < b.product_name
GROUP BY a.product_name, b.product_name, a.buyers, b.buyers HAVING count(*) >= 5
