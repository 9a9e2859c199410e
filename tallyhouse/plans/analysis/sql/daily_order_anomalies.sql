-- uses: clean_orders
WITH used AS (
    SELECT region, order_date AS calendar_day, 1 AS placed
    FROM clean_orders
    WHERE region IS NOT NULL AND order_date IS NOT NULL
), grid AS (
    FROM (SELECT DISTINCT region FROM used), (
        SELECT unnest(generate_series(min(calendar_day), max(calendar_day), INTERVAL 1 DAY))::DATE
                   AS calendar_day
        FROM used
    )
), series AS (
    SELECT region, calendar_day, count(placed) AS order_count
    FROM grid LEFT JOIN used USING (region, calendar_day)
    GROUP BY ALL
)
SELECT s.region, s.calendar_day, s.order_count, median(earlier.order_count) AS usual_count,
       CASE WHEN s.order_count > 2 * usual_count + 5 THEN 'high'
            WHEN s.order_count < usual_count / 2 - 5 THEN 'low'
            ELSE 'normal' END AS verdict
FROM series s, range(1, 9) AS weeks(back), series earlier
WHERE earlier.region = s.region AND earlier.calendar_day = s.calendar_day - (7 * back)::INT
GROUP BY s.region, s.calendar_day, s.order_count
HAVING count(*) = 8
