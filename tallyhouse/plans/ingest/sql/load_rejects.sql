-- uses: landing_readings
SELECT file_id, line_no, line_text, fault[1] AS reason, fault[2] AS bad_column
FROM landing_readings
WHERE NOT lenient AND fault IS NOT NULL
