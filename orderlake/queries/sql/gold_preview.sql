SELECT row_number() OVER (ORDER BY sum(quantity) DESC, product_name)::INTEGER AS row_no,
       product_name, sum(quantity)::BIGINT AS total_quantity, avg(price) AS avg_price,
       count(*) AS total_orders
FROM order_snapshots
GROUP BY product_name
QUALIFY row_no <= 20
