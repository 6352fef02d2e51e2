-- The feed rows that pass the three quality rules.
SELECT * FROM enriched_feed WHERE order_id IS NOT NULL AND quantity > 0 AND unit_price > 0
