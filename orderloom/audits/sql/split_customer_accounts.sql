WITH customers AS (
    SELECT customer_id, count(*) AS total_orders, sum(total_amount) AS lifetime_value
    FROM valid_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT *,
       first(customer_id) OVER (account ORDER BY total_orders DESC, customer_id) AS account_id,
       count(*) OVER account AS spellings,
       sum(lifetime_value) OVER account AS account_value
FROM customers
WINDOW account AS (PARTITION BY translate(trim(customer_id, ' ' || chr(9) || chr(160)),
                                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                          'abcdefghijklmnopqrstuvwxyz'))
QUALIFY spellings > 1
