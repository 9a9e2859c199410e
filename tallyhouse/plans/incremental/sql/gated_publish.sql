SELECT load_no, count(*) AS row_count,
       count(*) FILTER (order_id IS NULL OR region IS NULL OR country IS NULL
                        OR item_type IS NULL OR coalesce(units_sold, 0) <= 0) AS bad_rows,
       if(bad_rows * 10 > row_count, 'held', 'published') AS decision,
       if(decision = 'held', 0, row_count - bad_rows) AS published_rows,
       if(decision = 'held', 0, bad_rows) AS quarantined_rows,
       if(decision = 'held', row_count, 0) AS held_rows
FROM raw_sales_deliveries
GROUP BY load_no
