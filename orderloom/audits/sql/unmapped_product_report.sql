WITH folded AS (
    SELECT *, translate(trim(product_name, ' ' || chr(9) || chr(160)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM valid_orders WHERE product_category = 'Other'
)
SELECT product_name, count(*) AS total_orders, sum(total_amount) AS revenue,
       revenue / sum(revenue) OVER () AS share_of_other,
       CASE WHEN plain IN ('laptop', 'tablet') THEN 'Computing'
            WHEN plain IN ('monitor', 'webcam') THEN 'Peripherals'
            WHEN plain IN ('mouse', 'keyboard', 'headset') THEN 'Accessories' END AS near_category
FROM folded GROUP BY product_name, plain
