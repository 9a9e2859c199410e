-- uses: raw_value_counts
SELECT column_name, cell AS bad_value, n AS n_records
FROM raw_value_counts
WHERE (column_name = 'sales_channel' AND cell NOT IN ('Online', 'Offline'))
   OR (column_name = 'order_priority' AND cell NOT IN ('H', 'M', 'L', 'C'))
