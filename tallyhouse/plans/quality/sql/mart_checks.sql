-- uses: mart_reconciliation, dim_region, check_region_coverage
SELECT 'revenue_by_date' AS relation, check_name, failures
FROM (
    SELECT count(*) - count(order_date) AS not_null_order_date,
           count(*) - count(total_revenue) AS not_null_total_revenue,
           count(*) FILTER (round(total_revenue, 6) < 0) AS range_total_revenue
    FROM revenue_by_date
) UNPIVOT (failures FOR check_name IN (COLUMNS(*)))
UNION ALL
SELECT 'performance_by_channel', check_name, failures
FROM (
    SELECT count(*) - count(sales_channel) AS not_null_sales_channel,
           count(*) - count(total_revenue) AS not_null_total_revenue,
           count(DISTINCT sales_channel) FILTER (sales_channel NOT IN ('Online', 'Offline'))
               AS accepted_sales_channel,
           count(*) FILTER (round(total_revenue, 6) < 0) AS range_total_revenue,
           NULL::BIGINT AS equals_snapshot,
           (count(DISTINCT sales_channel) <> 2)::BIGINT AS both_channels
    FROM performance_by_channel
) UNPIVOT INCLUDE NULLS (failures FOR check_name IN (COLUMNS(*)))
UNION ALL
SELECT 'performance_by_order_priority', check_name, failures
FROM (
    SELECT count(*) - count(order_priority) AS not_null_order_priority,
           count(*) - count(avg_days_to_ship) AS not_null_avg_days_to_ship,
           count(*) FILTER (order_priority NOT IN ('H', 'M', 'L', 'C')) AS accepted_order_priority,
           count(*) FILTER (avg_days_to_ship < 0) AS range_avg_days_to_ship,
           range_avg_days_to_ship AS ship_time_nonnegative
    FROM performance_by_order_priority
) UNPIVOT (failures FOR check_name IN (COLUMNS(*)))
UNION ALL
SELECT 'performance_by_region', check_name, failures
FROM (
    SELECT count(*) - count(region) AS not_null_region,
           count(*) - count(total_revenue) AS not_null_total_revenue,
           count(region) - count(*) FILTER (region IN (FROM dim_region)) AS relationship_region,
           count(*) FILTER (round(total_revenue, 6) < 0) AS range_total_revenue,
           (SELECT count(*) FROM check_region_coverage WHERE counts_differ) AS country_counts
    FROM performance_by_region
) UNPIVOT (failures FOR check_name IN (COLUMNS(*)))
UNION ALL
SELECT 'product_performance', check_name, failures
FROM (
    SELECT count(*) - count(item_type) AS not_null_item_type,
           count(item_type) - count(*) FILTER (item_type IN (SELECT item_type FROM dim_product))
               AS relationship_item_type,
           count(*) FILTER (round(profit_margin, 9) > 100) AS range_profit_margin
    FROM product_performance
) UNPIVOT (failures FOR check_name IN (COLUMNS(*)))
UNION ALL
SELECT mart, measure || '_reconciles', (NOT agrees)::BIGINT
FROM mart_reconciliation
WHERE (mart, measure) IN (('performance_by_channel', 'revenue'), ('product_performance', 'profit'))
