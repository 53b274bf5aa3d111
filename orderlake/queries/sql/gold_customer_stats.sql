SELECT customer_name, count(*) AS total_orders, sum(quantity)::BIGINT AS total_quantity,
       sum(quantity * price::DECIMAL(24, 2))::DECIMAL(38, 2) AS revenue,
       count(DISTINCT product_name) AS distinct_products,
       min(order_date) AS first_order_at, max(order_date) AS last_order_at
FROM source_orders
GROUP BY customer_name
