-- uses: raw_value_counts
SELECT column_name, sum(n)::BIGINT AS row_count, max(if(cell IS NULL, n, 0)) AS null_count,
       count(cell) AS distinct_count, max(if(cell IS NULL, 0, n)) AS top_count,
       min(number) AS min_number, max(number) AS max_number,
       min(if(kind = 'date', cell, NULL))::DATE AS min_date,
       max(if(kind = 'date', cell, NULL))::DATE AS max_date,
       max(if(kind = 'text', length(cell), NULL))::INT AS max_length
FROM raw_value_counts
GROUP BY column_name
