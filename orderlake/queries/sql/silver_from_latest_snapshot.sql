SELECT order_id, customer_name, product_name, quantity::INTEGER AS quantity, price, order_date
FROM {{snapshots}}
WHERE is_newest
