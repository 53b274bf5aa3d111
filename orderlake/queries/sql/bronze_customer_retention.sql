WITH active AS (
    SELECT customer_name FROM source_orders
    WHERE order_date IS NULL OR order_date >= TIMESTAMP '2025-04-07'
), named AS (
    SELECT 'snapshots' AS store, customer_name AS name, quantity FROM order_snapshots
    UNION ALL
    SELECT 'changes', if(kind = 'change', customer_name, NULL), if(kind = 'change', quantity, NULL)
    FROM {{messages}}
    UNION ALL
    SELECT 'exports', customer_name, quantity FROM {{typed_lines}}
)
SELECT store, if(name IS NULL OR name IN (FROM active), name, '[erased]') AS customer_name,
       count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM named
GROUP BY 1, 2
