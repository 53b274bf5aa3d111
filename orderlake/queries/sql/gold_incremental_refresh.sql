WITH earlier AS (
    SELECT order_id, product_name, quantity, price::DECIMAL(10, 2) AS price
    FROM {{snapshots}} WHERE is_newest
), later AS (
    SELECT order_id, product_name, quantity, price FROM source_orders
), changed AS (
    (FROM earlier EXCEPT FROM later) UNION ALL (FROM later EXCEPT FROM earlier)
), old_products AS (
    SELECT DISTINCT product_name, true AS was_there FROM earlier
)
SELECT product_name, total_quantity, avg_price, total_orders,
       CASE WHEN was_there IS NULL THEN 'inserted'
            WHEN total_orders IS NULL THEN 'deleted'
            WHEN product_name IN (SELECT product_name FROM changed) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM {{source_gold}} FULL JOIN old_products USING (product_name)
