SELECT product_name, sum(quantity)::BIGINT AS total_quantity, avg(price) AS avg_price,
       count(order_id) AS total_orders
FROM order_snapshots
GROUP BY product_name
