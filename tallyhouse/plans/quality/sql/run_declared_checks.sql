-- uses: raw_value_counts
SELECT rule_id,
       sum(CASE
           WHEN column_name IS NULL THEN NULL
           WHEN rule_kind = 'not_null' THEN if(cell IS NULL, n, 0)
           WHEN rule_kind = 'unique' THEN if(cell IS NOT NULL AND n > 1, 1, 0)
           WHEN rule_kind = 'accepted_values' AND kind = 'text' AND accepted IS NOT NULL
               THEN if(NOT list_contains(accepted, cell), 1, 0)
           WHEN rule_kind = 'range' AND kind = 'number'
               THEN if((number < min_value AND NOT isnan(min_value)) OR number > max_value, n, 0)
       END)::BIGINT AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN failures > 0 THEN 'fail' ELSE 'invalid' END AS status
FROM check_rules LEFT JOIN raw_value_counts ON column_name = target_column
GROUP BY rule_id
