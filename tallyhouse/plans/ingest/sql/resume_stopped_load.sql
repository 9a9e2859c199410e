-- uses: accepted_lines, load_rejects
SELECT file_id, count(*) - count(reason) AS loaded_rows, count(reason) AS rejected_rows,
       sum(units_sold)::BIGINT AS total_units, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM (FROM accepted_lines UNION ALL BY NAME FROM load_rejects)
GROUP BY file_id
