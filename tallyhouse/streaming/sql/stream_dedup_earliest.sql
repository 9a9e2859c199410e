SELECT DISTINCT ON (order_id) * EXCLUDE (load_no, loaded_at),
       count(*) OVER (PARTITION BY order_id) AS rows_seen
FROM raw_sales_deliveries
ORDER BY order_date, region, country, item_type, sales_channel, order_priority,
         ship_date, units_sold, unit_price, unit_cost
