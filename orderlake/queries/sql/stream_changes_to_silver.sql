SELECT order_id, customer_name, product_name, quantity, price::DOUBLE AS price, order_date
FROM {{last_changes}}
WHERE op <> 'd'
