-- Every change once.
SELECT DISTINCT order_id, customer_name, product_name, quantity, price, order_date,
       op, lsn, committed_at
FROM {{messages}}
WHERE kind = 'change'
