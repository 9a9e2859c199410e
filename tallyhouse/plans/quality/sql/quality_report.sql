-- uses: raw_layer_checks, dimension_checks, orders_checks, mart_checks
SELECT *,
       CASE WHEN failures = 0 THEN 'pass' WHEN failures > 0 THEN 'fail' ELSE 'skipped' END
           AS status,
       max(failures) OVER () = 0 AS run_ok
FROM (
    FROM raw_layer_checks UNION ALL FROM dimension_checks
    UNION ALL FROM orders_checks UNION ALL FROM mart_checks
)
