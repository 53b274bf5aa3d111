SELECT file_name, line_no, order_id, customer_name, product_name, quantity, price, order_date
FROM {{typed_lines}}
WHERE NOT is_corrupt
