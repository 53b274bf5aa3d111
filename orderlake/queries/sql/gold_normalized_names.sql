WITH keyed AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS uses,
           lower(trim(regexp_replace(product_name, '[ \t\n\r\x{A0}]+', ' ', 'g'), ' '))
               AS product_key
    FROM source_orders
)
SELECT product_key, first(product_name ORDER BY uses DESC, product_name) AS display_name,
       count(DISTINCT product_name) AS spellings, sum(quantity)::BIGINT AS total_quantity,
       avg(price) AS avg_price, count(*) AS total_orders
FROM keyed
GROUP BY product_key
