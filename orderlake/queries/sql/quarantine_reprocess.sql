WITH refused AS (
    SELECT *,
           NOT json_exists(doc, 'price') AND json_exists(doc, 'unit_price') AS is_renamed,
           if(is_renamed, doc ->> 'unit_price', doc ->> 'price') AS given_price,
           regexp_full_match(given_price, '\d+,\d{1,2}') AS has_comma,
           trim(if(has_comma, replace(given_price, ',', '.'), given_price), ' ') AS price_text,
           if(regexp_full_match(doc ->> 'order_date', '\d\d\.\d\d\.\d{4} \d\d:\d\d'),
              try_strptime(doc ->> 'order_date', '%d.%m.%Y %H:%M'), NULL) AS day_first
    FROM {{screened_lines}}
    WHERE reasons IS NOT NULL
), repaired AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(try_cast(price_text AS DOUBLE))
             THEN try_cast(price_text AS DOUBLE) END AS price,
        coalesce(day_first, order_date) AS order_date)
    FROM refused
)
SELECT file_name, line_no, order_id, customer_name, product_name, quantity, price, order_date,
       nullif(concat_ws(',', if(is_renamed, 'renamed', NULL), if(has_comma, 'comma', NULL),
                        if(day_first IS NULL, NULL, 'day_first')), '') AS repairs,
       coalesce(order_id IS NOT NULL AND price > 0 AND quantity > 0
                AND (order_date IS NOT NULL OR NOT has_order_date), false) AS recovered
FROM repaired
