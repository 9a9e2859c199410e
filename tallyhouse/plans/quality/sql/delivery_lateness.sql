WITH lags AS (
    SELECT load_no, order_date, (loaded_at::DATE - order_date)::INT AS lag,
           max(order_date) OVER (
               ORDER BY load_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS mark
    FROM raw_sales_deliveries
)
SELECT load_no, count(*) AS row_count, count(*) - count(lag) AS undated_rows,
       count(*) FILTER (lag < 0) AS future_rows,
       list(lag ORDER BY lag)[(count(lag) + 1) // 2] AS median_lag,
       list(lag ORDER BY lag)[(99 * count(lag) + 99) // 100] AS p99_lag,
       max(lag) AS max_lag, count(*) FILTER (order_date <= mark) AS behind_rows
FROM lags
GROUP BY load_no
