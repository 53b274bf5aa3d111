WITH marked AS (
    SELECT *,
           lag((snapshot_no + 1, customer_name, product_name, quantity, price, order_date))
               OVER (PARTITION BY order_id ORDER BY snapshot_no)
           IS DISTINCT FROM (snapshot_no, customer_name, product_name, quantity, price, order_date)
               AS is_start
    FROM {{snapshots}}
), numbered AS (
    SELECT *, count_if(is_start) OVER (PARTITION BY order_id ORDER BY snapshot_no) AS stretch
    FROM marked
)
SELECT order_id, customer_name, product_name, quantity, price, order_date,
       min(snapshot_at) AS first_snapshot_at, max(snapshot_at) AS last_snapshot_at,
       count(*) AS snapshot_count
FROM numbered
GROUP BY order_id, customer_name, product_name, quantity, price, order_date, stretch
