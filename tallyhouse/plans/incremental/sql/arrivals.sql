SELECT *, coalesce(load_no::DOUBLE, '-infinity') AS step
FROM (FROM raw_sales_data UNION ALL BY NAME SELECT * EXCLUDE loaded_at FROM raw_sales_deliveries)
