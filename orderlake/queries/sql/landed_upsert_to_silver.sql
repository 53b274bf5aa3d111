SELECT order_id, customer_name, product_name, quantity, price, order_date, file_name, line_no
FROM {{typed_lines}}
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id
                           ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
