SELECT order_id, customer_name, product_name, quantity, price::DOUBLE AS price, order_date
FROM {{changes}}
WHERE committed_at <= TIMESTAMP '2025-05-01'
QUALIFY lsn = max(lsn) OVER (PARTITION BY order_id) AND op <> 'd'
