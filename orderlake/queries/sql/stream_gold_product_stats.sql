SELECT product_name, sum(quantity)::BIGINT AS total_quantity, avg(price) AS avg_price,
       count(*) AS total_orders
FROM {{last_changes}}
WHERE op <> 'd'
GROUP BY product_name
