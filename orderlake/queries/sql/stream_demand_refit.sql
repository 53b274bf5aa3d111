WITH gold AS (
    SELECT sum(quantity) AS y, avg(price) AS x
    FROM {{last_changes}} WHERE op <> 'd' GROUP BY product_name
), line AS (
    SELECT count(*) AS product_count,
           CASE WHEN count(*) >= 2 THEN if(min(x) < max(x), regr_slope(y, x), 0) END AS slope,
           avg(y) - slope * avg(x) AS intercept
    FROM gold
)
SELECT *, (SELECT avg((y - intercept - slope * x) ** 2) FROM gold) AS mse
FROM line
