WITH monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, product_name,
           sum(quantity)::BIGINT AS total_quantity, avg(price) AS avg_price,
           count(*) AS total_orders
    FROM source_orders WHERE order_date IS NOT NULL
    GROUP BY order_month, product_name
)
SELECT order_month,
       row_number() OVER (PARTITION BY order_month
                          ORDER BY total_quantity DESC, product_name)::INTEGER AS demand_rank,
       product_name, total_quantity, avg_price, total_orders
FROM monthly
QUALIFY demand_rank <= 10
