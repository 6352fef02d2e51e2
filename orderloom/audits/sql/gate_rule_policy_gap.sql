SELECT CASE WHEN order_id IS NULL THEN 'null_order_id'
            WHEN quantity * unit_price < 0 THEN 'negative_amount'
            ELSE 'pass' END AS batch_verdict,
       coalesce(nullif(concat_ws(',', if(order_id IS NOT NULL, NULL, 'valid_order_id'),
                                      if(quantity > 0, NULL, 'valid_quantity'),
                                      if(unit_price > 0, NULL, 'valid_price')), ''),
                'pass') AS stream_verdict,
       count(*) AS row_count, sum(quantity * unit_price) AS total_amount
FROM order_feed GROUP BY ALL
