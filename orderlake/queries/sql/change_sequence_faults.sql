SELECT order_id, lsn, op, committed_at, lag(lsn) OVER history AS previous_lsn,
       CASE WHEN op IN ('u', 'd') AND lag(op) OVER history IS NULL THEN 'never_created'
            WHEN op IN ('u', 'd') AND lag(op) OVER history = 'd' THEN 'changed_after_delete'
            WHEN op = 'c' AND lag(op) OVER history <> 'd' THEN 'created_twice' END AS fault
FROM {{changes}}
WINDOW history AS (PARTITION BY order_id ORDER BY lsn)
QUALIFY fault IS NOT NULL
