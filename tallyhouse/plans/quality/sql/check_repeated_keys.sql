SELECT if(grouping(order_date) = 1, 'unique', 'unique_combination') AS check_name,
       order_id, order_date, count(*) AS n_records
FROM raw_sales_data
GROUP BY GROUPING SETS ((order_id), (order_id, order_date))
HAVING n_records > 1 AND (order_id IS NOT NULL OR grouping(order_date) = 0)
