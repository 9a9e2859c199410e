-- uses: clean_orders
SELECT 'raw_sales_data' AS relation, check_name, failures
FROM (
    SELECT (count(*) = 0)::BIGINT AS not_empty,
           count(*) - count(order_id) AS not_null_order_id,
           count(*) - count(region) AS not_null_region,
           count(*) - count(country) AS not_null_country,
           count(*) - count(item_type) AS not_null_item_type,
           count(*) - count(units_sold) AS not_null_units_sold,
           count(*) FILTER (units_sold <= 0) AS range_units_sold
    FROM raw_sales_data
) UNPIVOT (failures FOR check_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_sales_data_clean', 'deduplicated', count(*) FILTER (n > 1)
FROM (SELECT count(*) AS n FROM clean_orders GROUP BY order_id)
