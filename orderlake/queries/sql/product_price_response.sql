WITH sold AS (
    SELECT product_name, price::DOUBLE AS x, quantity AS y
    FROM source_orders WHERE price > 0 AND quantity > 0
), lines AS (
    SELECT product_name, if(min(x) < max(x) AND min(y) < max(y), regr_slope(y, x), 0) AS slope,
           avg(y) - slope * avg(x) AS intercept
    FROM sold GROUP BY product_name
)
SELECT product_name, count(*) AS order_count, slope, intercept,
       avg((y - intercept - slope * x) ** 2) AS mse
FROM sold JOIN lines USING (product_name)
GROUP BY product_name, slope, intercept
