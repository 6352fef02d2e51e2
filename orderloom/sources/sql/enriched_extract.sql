-- Every extract row with its amount, UTC date and built-in category.
SELECT *,
       quantity * unit_price AS total_amount,
       (order_timestamp AT TIME ZONE 'UTC')::DATE AS order_date,
       CASE WHEN product_name IN ('Laptop', 'Tablet') THEN 'Computing'
            WHEN product_name IN ('Monitor', 'Webcam') THEN 'Peripherals'
            WHEN product_name IN ('Mouse', 'Keyboard', 'Headset') THEN 'Accessories'
            ELSE 'Other' END AS product_category
FROM order_extract
