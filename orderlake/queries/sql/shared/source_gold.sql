-- The statistics of each product in the source table.
SELECT product_name, sum(quantity)::BIGINT AS total_quantity, avg(price) AS avg_price,
       count(*) AS total_orders
FROM source_orders
GROUP BY product_name
