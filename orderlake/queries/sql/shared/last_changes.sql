-- Each order's change with the highest lsn.
SELECT * FROM {{changes}} QUALIFY lsn = max(lsn) OVER (PARTITION BY order_id)
