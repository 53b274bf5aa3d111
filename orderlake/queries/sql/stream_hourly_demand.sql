SELECT date_trunc('hour', order_date) AS hour_start, count(*) AS total_orders,
       sum(quantity)::BIGINT AS total_quantity,
       sum(quantity * price::DECIMAL(24, 2))::DECIMAL(38, 2) AS revenue
FROM {{changes}}
WHERE op = 'c' AND order_date IS NOT NULL
GROUP BY hour_start
