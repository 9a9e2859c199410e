SELECT time_bucket(INTERVAL 6 HOURS, loaded_at) - to_hours(6 * back) AS window_start,
       count(*) AS row_count,
       count(*) FILTER (order_id IS NULL OR region IS NULL OR country IS NULL
                        OR item_type IS NULL OR units_sold IS NULL) AS missing_rows,
       count(*) FILTER (units_sold <= 0) AS bad_units_rows,
       count(*) FILTER (coalesce(sales_channel, '') NOT IN ('Online', 'Offline'))
           AS bad_channel_rows,
       count(*) FILTER (ship_date < order_date) AS early_ship_rows
FROM raw_sales_deliveries, range(4) AS slides(back)
GROUP BY window_start
