-- uses: priced_after_each_load
SELECT state_load AS load_no,
       CASE sales_channel WHEN 'Online' THEN true WHEN 'Offline' THEN false END AS is_online,
       count(DISTINCT [order_id]) AS order_count, sum(units_sold)::BIGINT AS total_units,
       sum(revenue) AS total_revenue, sum(profit) AS total_profit
FROM priced_after_each_load
WHERE state_load IS NOT NULL
GROUP BY ALL
