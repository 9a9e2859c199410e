-- uses: dim_region, dim_order_priority, revenue_by_date, performance_by_channel
-- uses: performance_by_order_priority, performance_by_region, product_performance
SELECT 'raw_sales_data_clean' AS relation, 'raw' AS layer, 'table' AS stored_as,
       count(*) AS row_count
FROM clean_orders
UNION ALL SELECT 'region', 'normalized', 'table', count(*) FROM dim_region
UNION ALL SELECT 'country', 'normalized', 'table', count(*) FROM dim_country
UNION ALL SELECT 'product', 'normalized', 'table', count(*) FROM dim_product
UNION ALL SELECT 'order_priority', 'normalized', 'table', count(*) FROM dim_order_priority
UNION ALL SELECT 'orders', 'normalized', 'table', count(*) FROM orders_fact
UNION ALL SELECT 'revenue_by_date', 'analytics', 'view', count(*) FROM revenue_by_date
UNION ALL SELECT 'performance_by_channel', 'analytics', 'view', count(*) FROM performance_by_channel
UNION ALL SELECT 'performance_by_order_priority', 'analytics', 'view', count(*)
          FROM performance_by_order_priority
UNION ALL SELECT 'performance_by_region', 'analytics', 'view', count(*) FROM performance_by_region
UNION ALL SELECT 'product_performance', 'analytics', 'view', count(*) FROM product_performance
