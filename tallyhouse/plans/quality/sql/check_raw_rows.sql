SELECT *,
       concat_ws(',', if(order_id IS NULL, 'not_null_order_id', NULL),
                      if(region IS NULL, 'not_null_region', NULL),
                      if(country IS NULL, 'not_null_country', NULL),
                      if(item_type IS NULL, 'not_null_item_type', NULL),
                      if(units_sold IS NULL, 'not_null_units_sold', NULL),
                      if(units_sold <= 0, 'range_units_sold', NULL)) AS broken_rules
FROM raw_sales_data
WHERE broken_rules <> ''
