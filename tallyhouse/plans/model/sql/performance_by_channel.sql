-- uses: priced_rows
SELECT if(is_online, 'Online', 'Offline') AS sales_channel, count(DISTINCT id) AS order_count,
       sum(units_sold)::BIGINT AS total_units, sum(revenue) AS total_revenue,
       sum(profit) AS total_profit
FROM priced_rows
GROUP BY is_online
