SELECT order_id, customer_name, product_name, quantity, price::DOUBLE AS price, order_date, op, lsn,
       committed_at AS valid_from,
       lead(committed_at) OVER (PARTITION BY order_id ORDER BY lsn) AS valid_to,
       valid_to IS NULL AS is_current
FROM {{changes}}
QUALIFY op <> 'd'
