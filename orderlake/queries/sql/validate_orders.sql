WITH counted AS (
    SELECT [count(*) FILTER (NOT is_corrupt AND (price > 0) IS NOT TRUE),
            count(*) FILTER (NOT is_corrupt AND (quantity > 0) IS NOT TRUE),
            count(*) FILTER (NOT is_corrupt AND order_id IS NULL),
            count(*) FILTER (has_order_date AND order_date IS NULL)] AS counts,
           count(*) FILTER (NOT is_corrupt) AS rows_checked,
           count(*) FILTER (is_corrupt) AS corrupt_lines
    FROM {{typed_lines}}
), checks AS (
    SELECT *, unnest(counts) AS violations,
           unnest(['price > 0', 'quantity > 0', 'order_id is not null', 'timestamp format valid'])
               AS check_name
    FROM counted
)
SELECT check_name, if(violations = 0, 'PASS', 'FAIL') AS status, violations, rows_checked,
       corrupt_lines, list_max(counts) = 0 AS gate_passed
FROM checks
