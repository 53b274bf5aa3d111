SELECT order_id, customer_name, product_name, try_cast(quantity AS INTEGER) AS quantity,
       price, order_date
FROM order_snapshots
