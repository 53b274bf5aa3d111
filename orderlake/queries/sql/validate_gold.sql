WITH gold AS (
    SELECT 'snapshots' AS dataset, sum(quantity) AS total_quantity, avg(price) AS avg_price
    FROM order_snapshots GROUP BY product_name
    UNION ALL
    SELECT 'landed', sum(quantity), avg(price)
    FROM {{typed_lines}} WHERE NOT is_corrupt GROUP BY product_name
), counted AS (
    SELECT names.dataset,
           count(gold.dataset) FILTER (total_quantity IS NULL) AS without_quantity,
           count(gold.dataset) FILTER ((avg_price BETWEEN 0 AND 100000) IS NOT TRUE) AS mispriced
    FROM (VALUES ('snapshots'), ('landed')) AS names(dataset)
    LEFT JOIN gold ON gold.dataset = names.dataset
    GROUP BY names.dataset
), checks AS (
    SELECT dataset, unnest([1, 2, 3]) AS check_no,
           unnest(['Schema Check', 'Null Check', 'Price Range Check']) AS check_name,
           unnest([0, without_quantity, mispriced]) AS violations,
           unnest(['All required columns are present.', 'No empty values (NULL).',
                   'All prices in valid range.']) AS passed,
           unnest([NULL, 'NULL values detected in total_quantity column.',
                   'Found ' || mispriced || ' invalid prices!']) AS failed,
           without_quantity + mispriced = 0 AS gate_passed
    FROM counted
)
SELECT dataset, check_no, check_name, if(violations = 0, 'PASS', 'FAIL') AS status, violations,
       if(violations = 0, passed, failed) AS details, gate_passed
FROM checks
