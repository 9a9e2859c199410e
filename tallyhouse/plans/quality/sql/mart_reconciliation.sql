-- uses: revenue_by_date, performance_by_channel, performance_by_order_priority
-- uses: performance_by_region, product_performance
SELECT mart, unnest(['revenue', 'profit']) AS measure, unnest(totals) AS mart_total,
       unnest(daily) AS daily_total, coalesce(abs(mart_total - daily_total) <= 0.01, true) AS agrees
FROM (
    SELECT 'performance_by_channel' AS mart, [sum(total_revenue), sum(total_profit)] AS totals
    FROM performance_by_channel
    UNION ALL
    SELECT 'performance_by_order_priority', [sum(total_revenue), sum(total_profit)]
    FROM performance_by_order_priority
    UNION ALL
    SELECT 'performance_by_region', [sum(total_revenue), sum(total_profit)]
    FROM performance_by_region
    UNION ALL
    SELECT 'product_performance', [sum(total_revenue), sum(total_profit)]
    FROM product_performance
), (SELECT [sum(total_revenue), sum(total_profit)] AS daily FROM revenue_by_date)
