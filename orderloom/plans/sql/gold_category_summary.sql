SELECT product_category, count(order_id) AS total_orders, sum(total_amount) AS total_revenue,
       sum(quantity)::BIGINT AS total_units_sold, avg(unit_price) AS avg_unit_price
FROM enriched_feed GROUP BY ALL
