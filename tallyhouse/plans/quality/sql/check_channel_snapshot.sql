-- uses: performance_by_channel, final_marts
WITH built AS (
    SELECT 1 AS run_no, * FROM performance_by_channel
    UNION ALL
    SELECT 2, group_value, order_count, total_units, total_revenue, total_profit
    FROM final_marts WHERE mart = 'performance_by_channel'
), found AS (
    SELECT 'mart' AS source, * FROM built
    UNION ALL
    SELECT 'snapshot', unnest([1, 2]), * FROM performance_by_channel
), compared AS (
    SELECT run_no, if(count(DISTINCT source) = 2, 'both', min(source)) AS side,
           sales_channel, order_count, total_units,
           min(total_revenue) AS total_revenue, min(total_profit) AS total_profit
    FROM found
    GROUP BY run_no, sales_channel, order_count, total_units,
             printf('%.9e', found.total_revenue), printf('%.9e', found.total_profit)
)
SELECT *, count(*) FILTER (side <> 'both') OVER (PARTITION BY run_no) AS failures,
       if(failures = 0, 'pass', 'fail') AS status
FROM compared
