WITH decisive AS (
    SELECT * FROM {{changes}} WHERE committed_at <= TIMESTAMP '2025-05-01'
    QUALIFY lsn = max(lsn) OVER (PARTITION BY order_id)
)
SELECT product_name, sum(quantity)::BIGINT AS total_quantity, avg(price) AS avg_price,
       count(*) AS total_orders
FROM decisive
WHERE op <> 'd'
GROUP BY product_name
