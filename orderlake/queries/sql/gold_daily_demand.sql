SELECT product_name, order_date::DATE AS order_day, sum(quantity)::BIGINT AS total_quantity,
       avg(price) AS avg_price, count(*) AS total_orders,
       sum(quantity * price::DECIMAL(24, 2))::DECIMAL(38, 2) AS revenue
FROM source_orders
GROUP BY product_name, order_day
