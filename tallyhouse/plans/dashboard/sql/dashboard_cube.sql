-- uses: priced_rows
SELECT grouping(order_year, country, item_type, is_online)::INT AS rolled_up,
       order_year, country, item_type, is_online, count(DISTINCT id) AS order_count,
       sum(units_sold)::BIGINT AS total_units, sum(revenue) AS total_revenue,
       sum(profit) AS total_profit
FROM (SELECT *, year(order_date)::INT AS order_year FROM priced_rows)
GROUP BY CUBE (order_year, country, item_type, is_online)
HAVING order_count > 0
