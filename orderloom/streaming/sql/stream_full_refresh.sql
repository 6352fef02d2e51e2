SELECT order_id, quantity * unit_price AS total_amount, doc ->> 'channel' AS channel,
       doc ->> '$.shipping.method' AS shipping_method,
       try_cast(doc ->> '$.shipping.fee' AS DOUBLE) AS shipping_fee,
       CASE WHEN json_type(doc, '$.tags') = 'ARRAY'
            THEN coalesce(list_aggregate(doc ->> '$.tags[*]', 'string_agg', ','), '') END AS tags
FROM json_records WHERE is_valid
