-- uses: placed_rows
SELECT source_order_id AS order_id, region, country, item_type,
       if(is_online, 'Online', 'Offline') AS sales_channel, order_date,
       (ship_date - order_date)::INT AS days_to_ship, units_sold, unit_cost, unit_price,
       revenue, profit
FROM placed_rows
