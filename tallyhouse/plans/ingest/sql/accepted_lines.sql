-- uses: landing_readings
SELECT * EXCLUDE (lenient, line_text, fault)
FROM landing_readings
WHERE NOT lenient AND fault IS NULL
