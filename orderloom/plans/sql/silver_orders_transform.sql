SELECT * EXCLUDE (product_category),
       hour(order_timestamp AT TIME ZONE 'UTC')::INTEGER AS order_hour,
       product_category,
       TIMESTAMPTZ '2025-07-08 13:00:00+00' AS processing_timestamp
FROM enriched_extract
