-- uses: load_rejects
SELECT * EXCLUDE (lenient, line_text, fault)
FROM landing_readings SEMI JOIN load_rejects USING (file_id, line_no)
WHERE lenient AND fault IS NULL
