WITH cells AS (
    SELECT unnest([
        {name: 'order_id', value: order_id::VARCHAR, measure: order_id::DOUBLE},
        {name: 'customer_id', value: customer_id, measure: length(customer_id)},
        {name: 'product_name', value: product_name, measure: length(product_name)},
        {name: 'quantity', value: quantity::VARCHAR, measure: quantity},
        {name: 'unit_price', value: if(unit_price = 0, '0', unit_price::VARCHAR),
        measure: unit_price},
        {name: 'order_timestamp', value: order_timestamp::VARCHAR, measure: epoch(order_timestamp)}
    ], recursive := true)
    FROM order_feed
), counted AS (
    SELECT *, count(*) AS copies FROM cells GROUP BY ALL
)
SELECT name AS column_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_count,
       min(measure) AS min_measure, max(measure) AS max_measure
FROM unnest(['order_id', 'customer_id', 'product_name', 'quantity', 'unit_price',
             'order_timestamp'])
     AS profiled(name)
LEFT JOIN counted USING (name)
GROUP BY name
