WITH linked AS (
    SELECT *, lag(order_id) OVER by_time AS previous_order_id,
           epoch_us(order_date) - epoch_us(lag(order_date) OVER by_time) AS gap_micros
    FROM source_orders WHERE order_date IS NOT NULL
    WINDOW by_time AS (PARTITION BY customer_name, product_name, quantity, price
                       ORDER BY order_date, order_id)
)
SELECT order_id, previous_order_id,
       last_value(if(gap_micros <= 60000000, NULL, order_id) IGNORE NULLS) OVER (
           PARTITION BY customer_name, product_name, quantity, price
           ORDER BY order_date, order_id) AS first_order_id,
       gap_micros
FROM linked
QUALIFY gap_micros <= 60000000
