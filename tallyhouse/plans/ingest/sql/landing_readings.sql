-- uses: landing_fields
-- Every line is read twice: strictly, and leniently after rewriting it to the standard dialect.
WITH spellings AS (
    SELECT file_id, line_no, line_text, false AS lenient, if(mark = ',', fields, []) AS f
    FROM landing_fields
    UNION ALL
    SELECT file_id, line_no, line_text, true,
           [
               CASE
                   WHEN i IN (6, 8)
                       THEN regexp_replace(field, '^ *(\d\d)\.(\d\d)\.(\d{4}) *$', '\3-\2-\1')
                   WHEN i = 9 AND field SIMILAR TO ' *[+-]?\d{1,3}(,\d{3})+ *'
                       THEN replace(field, ',', '')
                   WHEN i IN (10, 11) THEN regexp_replace(field, '^ *\$([^ ])', '\1')
                   ELSE field
               END
               FOR field, i IN fields
           ]
    FROM landing_fields
), typed AS (
    SELECT *,
           [
               if(field SIMILAR TO ' *(\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d) *'
                  AND field NOT LIKE '%0000%',
                  try_strptime(trim(field), ['%m/%d/%Y', '%Y-%m-%d'])::DATE, NULL)
               FOR field IN [f[6], f[8]]
           ] AS dates,
           [
               if(field SIMILAR TO ' *[+-]?\d+ *', try_cast(field AS BIGINT), NULL)
               FOR field IN [f[7], f[9]]
           ] AS integers,
           [
               if(field SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
                  AND isfinite(try_cast(field AS DOUBLE)), try_cast(field AS DOUBLE), NULL)
               FOR field IN [f[10], f[11]]
           ] AS amounts
    FROM spellings
)
SELECT lenient, line_text, file_id, line_no, f[1] AS region, f[2] AS country, f[3] AS item_type,
       f[4] AS sales_channel, f[5] AS order_priority, dates[1] AS order_date,
       integers[1] AS order_id, dates[2] AS ship_date, integers[2] AS units_sold,
       amounts[1] AS unit_price, amounts[2] AS unit_cost,
       CASE
           WHEN len(f) <> 12 THEN ['field_count', NULL]
           WHEN length(f[1]) > 255 THEN ['too_long', 'region']
           WHEN length(f[2]) > 255 THEN ['too_long', 'country']
           WHEN length(f[3]) > 255 THEN ['too_long', 'item_type']
           WHEN length(f[4]) > 255 THEN ['too_long', 'sales_channel']
           WHEN length(f[5]) > 255 THEN ['too_long', 'order_priority']
           WHEN f[6] IS NOT NULL AND order_date IS NULL THEN ['bad_date', 'order_date']
           WHEN f[7] IS NOT NULL AND order_id IS NULL THEN ['bad_integer', 'order_id']
           WHEN f[8] IS NOT NULL AND ship_date IS NULL THEN ['bad_date', 'ship_date']
           WHEN f[9] IS NOT NULL AND units_sold IS NULL THEN ['bad_integer', 'units_sold']
           WHEN f[10] IS NOT NULL AND unit_price IS NULL THEN ['bad_number', 'unit_price']
           WHEN f[11] IS NOT NULL AND unit_cost IS NULL THEN ['bad_number', 'unit_cost']
       END AS fault
FROM typed
