SELECT file_id, count(*) AS line_count,
       min(file_id) OVER (PARTITION BY list(line_text ORDER BY line_no)) AS same_as,
       count(*) FILTER (line_text <> '' AND first_file < file_id) AS seen_lines
FROM (SELECT *, min(file_id) OVER (PARTITION BY line_text) AS first_file FROM landing_lines)
GROUP BY file_id
