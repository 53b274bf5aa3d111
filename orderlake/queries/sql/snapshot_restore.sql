SELECT order_id, customer_name, product_name, quantity::INTEGER AS quantity, price, order_date
FROM {{snapshots}}
WHERE snapshot_at <= TIMESTAMP '2025-05-01'
QUALIFY snapshot_at = max(snapshot_at) OVER ()
