WITH gold AS (
    SELECT snapshot_at, snapshot_no, sum(quantity) AS y, avg(price::DECIMAL(10, 2)) AS x
    FROM {{snapshots}} GROUP BY snapshot_at, snapshot_no, product_name
), lines AS (
    SELECT snapshot_at, snapshot_no AS line_no, count(*) AS product_count,
           CASE WHEN count(*) >= 2 THEN if(min(x) < max(x), regr_slope(y, x), 0) END AS slope,
           avg(y) - slope * avg(x) AS intercept
    FROM gold GROUP BY snapshot_at, snapshot_no
)
SELECT snapshot_at, product_count, slope, intercept,
       (SELECT avg((y - intercept - slope * x) ** 2) FROM gold WHERE snapshot_no = line_no)
           AS train_mse,
       (SELECT avg((y - intercept - slope * x) ** 2) FROM gold WHERE snapshot_no = line_no + 1)
           AS next_mse
FROM lines
