SELECT file_name, line_no,
       CASE WHEN fields IS NULL THEN 'field_count'
            WHEN list_contains(fields, '') THEN 'missing_value'
            ELSE 'bad_value' END AS reason,
       CASE WHEN fields IS NOT NULL THEN
           ['order_id', 'customer_id', 'product_name', 'quantity', 'unit_price', 'order_timestamp']
           [coalesce(list_position(fields, ''), first_without_value)] END AS field_name
FROM csv_records WHERE first_without_value IS NOT NULL
