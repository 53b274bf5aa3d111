SELECT row_number() OVER (ORDER BY order_date DESC NULLS LAST, order_id, customer_name,
                                   product_name, quantity, price)::INTEGER AS row_no,
       order_id, customer_name, product_name, quantity::INTEGER AS quantity, price, order_date
FROM order_snapshots
QUALIFY row_no <= 5
