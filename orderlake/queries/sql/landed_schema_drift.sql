WITH fields AS (
    SELECT file_name, landed_at, unnest(json_keys(doc)) AS field_name,
           unnest(json_type(doc, '$.*')) AS sql_type
    FROM {{typed_lines}}
)
SELECT field_name,
       CASE WHEN sql_type = 'VARCHAR' THEN 'string'
            WHEN sql_type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(sql_type)
            ELSE 'number' END AS json_type,
       count(*) AS line_count, count(DISTINCT file_name) AS file_count,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       field_name IN ('order_id', 'customer_name', 'product_name', 'quantity', 'price',
                      'order_date') AS is_known
FROM fields
GROUP BY ALL
