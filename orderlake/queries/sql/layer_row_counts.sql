WITH bronze AS (
    SELECT product_name, quantity FROM order_snapshots
    UNION ALL
    SELECT product_name, quantity FROM source_orders
)
SELECT 'source' AS layer, count(*) AS row_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM source_orders
UNION ALL
SELECT unnest(['bronze', 'silver']), count(*), coalesce(sum(quantity), 0)::BIGINT FROM bronze
UNION ALL
SELECT 'gold', count(DISTINCT product_name), coalesce(sum(quantity), 0)::BIGINT FROM bronze
