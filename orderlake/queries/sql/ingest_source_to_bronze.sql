SELECT order_id, customer_name, product_name, quantity::BIGINT AS quantity,
       price::DOUBLE AS price, order_date, TIMESTAMP '2025-07-07' AS snapshot_at
FROM source_orders
