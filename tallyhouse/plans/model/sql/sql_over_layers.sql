-- uses: orders_fact, dim_country
SELECT region, is_online, count(DISTINCT id) AS order_count, sum(units_sold)::BIGINT AS total_units
FROM orders_fact JOIN dim_country USING (country)
WHERE year(order_date) = 2023 AND order_priority = 'H'
GROUP BY ALL
