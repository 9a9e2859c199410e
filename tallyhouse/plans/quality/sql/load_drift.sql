-- uses: raw_value_counts
WITH usual AS (
    SELECT load_no, column_name, cell, n / (SELECT count(*) FROM raw_sales_data) AS usual_share
    FROM raw_value_counts, (SELECT DISTINCT load_no FROM raw_sales_deliveries)
    WHERE kind = 'text'
), arrived AS (
    SELECT load_no, column_name, cell, count(*) AS n,
           n / sum(n) OVER (PARTITION BY load_no, column_name) AS share
    FROM raw_sales_deliveries UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (region, country, item_type, sales_channel, order_priority)
    )
    GROUP BY load_no, column_name, cell
), paired AS (
    SELECT load_no, column_name, max(n) AS n, coalesce(max(share), 0) AS share,
           coalesce(max(usual_share), 0) AS usual_share
    FROM (FROM usual UNION ALL BY NAME FROM arrived)
    GROUP BY load_no, column_name, cell
)
SELECT load_no, column_name, sum(abs(share - usual_share)) / 2 AS distance,
       count(*) FILTER (usual_share = 0) AS new_values,
       sum(if(usual_share = 0, n, 0))::BIGINT AS new_rows
FROM paired
GROUP BY ALL
