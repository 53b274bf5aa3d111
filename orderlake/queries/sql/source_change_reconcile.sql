WITH compared AS (
    SELECT order_id, t.lsn AS last_lsn,
           s.order_id IS NOT NULL AS in_source, coalesce(t.op <> 'd', false) AS in_topic,
           concat_ws(',',
               if(s.customer_name <> t.customer_name, 'customer_name', NULL),
               if(s.product_name <> t.product_name, 'product_name', NULL),
               if(s.quantity <> t.quantity, 'quantity', NULL),
               if(s.price <> t.price, 'price', NULL),
               if(s.order_date IS DISTINCT FROM t.order_date, 'order_date', NULL)) AS differing
    FROM source_orders AS s FULL JOIN {{last_changes}} AS t USING (order_id)
)
SELECT order_id,
       CASE WHEN NOT in_topic THEN 'missing_in_topic'
            WHEN NOT in_source THEN 'missing_in_source'
            ELSE 'different' END AS issue,
       if(in_source AND in_topic, differing, NULL) AS differing_columns, last_lsn
FROM compared
WHERE in_source <> in_topic OR (in_source AND differing <> '')
