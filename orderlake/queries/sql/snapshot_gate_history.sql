WITH orders AS (
    SELECT *, avg(price::DECIMAL(10, 2)) OVER (PARTITION BY snapshot_at, product_name) AS avg_price
    FROM {{snapshots}}
)
SELECT snapshot_at, count(*) AS order_count,
       count(*) FILTER (price <= 0) AS bad_prices,
       count(*) FILTER (quantity <= 0) AS bad_quantities,
       count(*) FILTER (order_date IS NULL) AS missing_dates,
       count(DISTINCT product_name) AS product_count,
       count(DISTINCT product_name) FILTER (avg_price NOT BETWEEN 0 AND 100000)
           AS products_out_of_range,
       products_out_of_range = 0 AS gate_passed
FROM orders
GROUP BY snapshot_at
