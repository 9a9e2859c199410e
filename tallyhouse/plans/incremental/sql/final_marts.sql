-- uses: final_orders
WITH priced AS (
    SELECT o.* EXCLUDE (region, unit_price, unit_cost), [order_id] AS id,
           units_sold * p.unit_price AS revenue, units_sold * (p.unit_price - p.unit_cost) AS profit
    FROM final_orders AS o
    JOIN (SELECT DISTINCT item_type, unit_cost, unit_price FROM final_orders) AS p USING (item_type)
)
SELECT 'revenue_by_date' AS mart, order_date::VARCHAR AS group_value,
       sum(revenue) AS total_revenue, sum(profit) AS total_profit
FROM priced GROUP BY order_date
UNION ALL BY NAME
SELECT 'performance_by_channel' AS mart,
       if(bool_or(sales_channel = 'Online'), 'Online', 'Offline') AS group_value,
       count(DISTINCT id) AS order_count, sum(units_sold)::BIGINT AS total_units,
       sum(revenue) AS total_revenue, sum(profit) AS total_profit
FROM priced GROUP BY list_position(['Online', 'Offline'], sales_channel)
UNION ALL BY NAME
SELECT 'performance_by_order_priority' AS mart, order_priority AS group_value,
       avg(ship_date - order_date) AS avg_days_to_ship, count(DISTINCT id) AS order_count,
       sum(revenue) AS total_revenue, sum(profit) AS total_profit
FROM priced GROUP BY order_priority
UNION ALL BY NAME
SELECT 'performance_by_region' AS mart, country AS group_value, region,
       count(DISTINCT id) AS order_count, sum(revenue) AS total_revenue, sum(profit) AS total_profit
FROM priced
JOIN (SELECT DISTINCT country, region FROM final_orders WHERE region IS NOT NULL) USING (country)
GROUP BY region, country
UNION ALL BY NAME
SELECT 'product_performance' AS mart, item_type AS group_value,
       sum(units_sold)::BIGINT AS total_units, sum(revenue) AS total_revenue,
       sum(profit) AS total_profit, total_profit / nullif(total_revenue, 0) * 100 AS profit_margin
FROM priced GROUP BY item_type
