WITH quartiles AS (
    SELECT product_name,
           list(price ORDER BY price)[(count(*) + 3) // 4] AS q1,
           list(price ORDER BY price)[(3 * count(*) + 3) // 4] AS q3
    FROM source_orders GROUP BY product_name
)
SELECT order_id, product_name, price, q1, q3, if(price < q1, 'low', 'high') AS side
FROM source_orders JOIN quartiles USING (product_name)
WHERE price NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
