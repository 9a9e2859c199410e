SELECT file_id, line_no, line_text, if(contains(line_text, ','), ',', ';') AS mark,
       [
           nullif(if(field LIKE '"%',
                     replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), '')
           FOR field IN regexp_extract_all(
               mark || line_text, mark || '("(?:[^"]|"")*"?|[^' || mark || ']*)', 1
           )
       ] AS fields
FROM landing_lines
