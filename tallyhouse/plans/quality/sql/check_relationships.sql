SELECT 'country' AS column_name, country AS orphan_value, load_no, order_id, order_date
FROM raw_sales_deliveries ANTI JOIN stored_country USING (country)
WHERE country IS NOT NULL
UNION ALL
SELECT 'item_type', item_type, load_no, order_id, order_date
FROM raw_sales_deliveries ANTI JOIN stored_product USING (item_type)
WHERE item_type IS NOT NULL
