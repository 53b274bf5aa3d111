WITH snapshots AS {{snapshots}},
calendar AS (SELECT DISTINCT snapshot_no, snapshot_at FROM snapshots),
compared AS (
    SELECT coalesce(later.snapshot_no, earlier.snapshot_no + 1) AS snapshot_no,
           coalesce(later.order_id, earlier.order_id) AS order_id,
           CASE WHEN earlier.order_id IS NULL THEN 'inserted'
                WHEN later.order_id IS NULL THEN 'deleted'
                ELSE 'updated' END AS change_type,
           concat_ws(',',
               if(later.customer_name <> earlier.customer_name, 'customer_name', NULL),
               if(later.product_name <> earlier.product_name, 'product_name', NULL),
               if(later.quantity <> earlier.quantity, 'quantity', NULL),
               if(later.price <> earlier.price, 'price', NULL),
               if(later.order_date IS DISTINCT FROM earlier.order_date, 'order_date', NULL))
               AS differing
    FROM snapshots AS later
    FULL JOIN snapshots AS earlier
        ON later.order_id = earlier.order_id AND later.snapshot_no = earlier.snapshot_no + 1
)
SELECT snapshot_at, order_id, change_type,
       if(change_type = 'updated', differing, NULL) AS changed_columns
FROM compared JOIN calendar USING (snapshot_no)
WHERE change_type <> 'updated' OR differing <> ''
