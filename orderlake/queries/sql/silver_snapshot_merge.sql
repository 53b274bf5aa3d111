SELECT order_id, customer_name, product_name, quantity::INTEGER AS quantity, price, order_date,
       min(snapshot_at) OVER (PARTITION BY order_id) AS first_seen_at,
       snapshot_at AS last_seen_at, NOT is_newest AS is_deleted
FROM {{snapshots}}
QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY order_id)
