-- uses: clean_orders
SELECT item_type, count(*) AS order_count, count(DISTINCT unit_price) AS price_count,
       covar_pop(ln(units_sold), ln(unit_price)) / var_pop(ln(unit_price)) AS elasticity,
       avg(ln(units_sold)) - elasticity * avg(ln(unit_price)) AS intercept,
       corr(ln(units_sold), ln(unit_price)) ** 2 AS r_squared
FROM clean_orders
WHERE item_type IS NOT NULL AND units_sold > 0 AND unit_price > 0
GROUP BY item_type
HAVING order_count >= 3 AND price_count >= 2 AND count(DISTINCT units_sold) >= 2
