WITH silver AS (
    SELECT * FROM {{typed_lines}} WHERE NOT is_corrupt
), gold AS (
    SELECT sum(quantity) IS NOT NULL AND (avg(price) BETWEEN 0 AND 100000) IS TRUE AS is_sound
    FROM silver GROUP BY product_name
), failure AS (
    SELECT CASE WHEN NOT bool_and(is_sound) THEN 4 WHEN count(*) < 2 THEN 5 END AS step_no FROM gold
), steps(step_no, step_name, row_count) AS (
    VALUES (1, 'bronze', (SELECT count(*) FROM landed_orders)),
           (2, 'silver', (SELECT count(*) FROM silver)),
           (3, 'gold', (SELECT count(*) FROM gold)),
           (4, 'validate', NULL), (5, 'train', NULL), (6, 'promote', NULL)
)
SELECT step_no, step_name,
       CASE WHEN step_no = (FROM failure) THEN 'failed'
            WHEN step_no > (FROM failure) THEN 'skipped'
            ELSE 'done' END AS status,
       row_count
FROM steps
