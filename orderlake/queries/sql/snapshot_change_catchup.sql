WITH base AS (
    SELECT * FROM {{snapshots}} WHERE is_newest
), decisive AS (
    SELECT * FROM {{changes}}
    WHERE committed_at >= coalesce((SELECT max(snapshot_at) FROM base), committed_at)
    QUALIFY lsn = max(lsn) OVER (PARTITION BY order_id)
)
SELECT order_id, customer_name, product_name, quantity::INTEGER AS quantity, price, order_date,
       'snapshot' AS origin
FROM base ANTI JOIN decisive USING (order_id)
UNION ALL
SELECT order_id, customer_name, product_name, quantity, price::DOUBLE, order_date, 'change'
FROM decisive WHERE op <> 'd'
