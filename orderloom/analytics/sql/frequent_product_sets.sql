WITH RECURSIVE lines AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, order_timestamp) AS checkout,
           product_name
    FROM valid_orders
    WHERE customer_id IS NOT NULL AND product_name IS NOT NULL AND order_timestamp IS NOT NULL
), subsets AS (
    SELECT checkout, [product_name] AS names FROM lines
    UNION ALL
    SELECT checkout, list_append(names, product_name)
    FROM subsets JOIN lines USING (checkout) WHERE product_name > names[-1] AND len(names) < 4
)
SELECT names[1] AS product_1, names[2] AS product_2, names[3] AS product_3, names[4] AS product_4,
       count(*) AS checkouts, count(*) / (SELECT max(checkout) FROM lines) AS support
FROM subsets WHERE len(names) > 1
GROUP BY names HAVING count(*) >= 3 AND count(*) * 10000 >= (SELECT max(checkout) FROM lines)
