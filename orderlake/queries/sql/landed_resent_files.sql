WITH files AS (
    SELECT file_name, make_timestamp(epoch_us(min(landed_at))) AS landed_at, count(*) AS line_count,
           list((line_no, json_line) ORDER BY line_no) AS content
    FROM landed_orders GROUP BY file_name
)
SELECT file_name, landed_at, line_count,
       first(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name)
           AS original_file_name
FROM files
QUALIFY file_name <> original_file_name
