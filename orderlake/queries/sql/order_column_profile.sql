WITH names(column_name) AS (
    VALUES ('order_id'), ('customer_name'), ('product_name'), ('quantity'), ('price'),
           ('order_date')
), cells AS (
    SELECT unnest(['order_id', 'customer_name', 'product_name', 'quantity', 'price', 'order_date'])
               AS name,
           unnest([order_id::VARCHAR, customer_name, product_name, quantity::VARCHAR,
                   (price + 0)::VARCHAR, order_date::VARCHAR]) AS value,
           unnest([order_id::DOUBLE, length(customer_name), length(product_name), quantity, price,
                   floor(epoch(order_date))]) AS measure
    FROM {{typed_lines}} WHERE NOT is_corrupt
)
SELECT column_name, count(name) AS row_count, count(name) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, min(measure) AS min_value, max(measure) AS max_value
FROM names LEFT JOIN cells ON name = column_name
GROUP BY column_name
