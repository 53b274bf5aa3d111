SELECT msg_partition, msg_offset, op, order_id, customer_name, product_name, quantity, price,
       order_date
FROM {{messages}}
WHERE kind = 'change' AND op IN ('c', 'r')
