-- uses: clean_orders
WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
               AS calendar_day
    FROM clean_orders
), regions AS (
    SELECT DISTINCT region FROM clean_orders WHERE order_date IS NOT NULL
)
SELECT region, calendar_day, count(order_date) AS open_orders,
       coalesce(sum(units_sold), 0)::BIGINT AS open_units
FROM (
    FROM regions, calendar
    UNION ALL BY NAME
    FROM calendar JOIN clean_orders
        ON order_date <= calendar_day AND coalesce(ship_date, 'infinity') > calendar_day
)
GROUP BY ALL
