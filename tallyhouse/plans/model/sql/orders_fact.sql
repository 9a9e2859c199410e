-- uses: clean_orders
SELECT md5(coalesce(order_id::VARCHAR, '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(order_date::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS id,
       order_id AS source_order_id, country,
       CASE sales_channel WHEN 'Online' THEN true WHEN 'Offline' THEN false END AS is_online,
       order_priority, item_type AS product_id, units_sold, order_date, ship_date
FROM clean_orders
