SELECT doc ->> 'op' AS op,
       try_cast(regexp_extract(doc -> '$.after.order_id', '^-?\d+$') AS BIGINT) AS order_id,
       if(json_type(doc, '$.after.product_name') = 'VARCHAR', doc ->> '$.after.product_name', NULL)
           AS product_name,
       if(json_type(doc, '$.after.price') = 'VARCHAR', doc ->> '$.after.price', NULL)
           AS price_encoded
FROM {{envelopes}}
WHERE op IN ('c', 'r') AND order_id IS NOT NULL
