SELECT customer_id, round(sum(total_amount), 4) AS lifetime_value,
       rank() OVER (ORDER BY lifetime_value DESC) AS value_rank,
       sum(lifetime_value) OVER (ORDER BY lifetime_value DESC)
           / nullif(sum(lifetime_value) OVER (), 0)
           AS cumulative_share
FROM valid_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
