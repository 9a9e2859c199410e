WITH gaps AS (
    SELECT order_id, loaded_at, struct_pack(*COLUMNS(* EXCLUDE (load_no, loaded_at))) AS version,
           loaded_at - lag(loaded_at) OVER (PARTITION BY order_id ORDER BY loaded_at) AS gap
    FROM raw_sales_deliveries
    WHERE order_id IS NOT NULL
), bursts AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 24 HOURS)
                  OVER (PARTITION BY order_id ORDER BY loaded_at) AS burst_no
    FROM gaps
)
SELECT order_id, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(*) AS row_count, count(DISTINCT version) AS version_count
FROM bursts
GROUP BY order_id, burst_no
HAVING version_count > 1
