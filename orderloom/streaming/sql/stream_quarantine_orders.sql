SELECT *, concat_ws(',', if(order_id IS NOT NULL, NULL, 'valid_order_id'),
                         if(quantity > 0, NULL, 'valid_quantity'),
                         if(unit_price > 0, NULL, 'valid_price')) AS failed_rules
FROM order_feed WHERE failed_rules <> ''
