SELECT file_name, count(*) AS line_count, count(*) - count(reasons) AS accepted_lines,
       count(reasons) AS quarantined_lines, count(reasons) = 0 AS is_clean
FROM {{screened_lines}}
GROUP BY file_name
