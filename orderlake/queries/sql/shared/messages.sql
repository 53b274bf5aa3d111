-- Every message with its kind and its decoded fields.
WITH fields AS (
    SELECT *, doc ->> 'op' AS op,
           if(op = 'd', doc -> '$.before.order_id', doc -> '$.after.order_id') AS id_json,
           if(op = 'd', NULL, doc -> 'after') AS after
    FROM {{envelopes}}
), typed AS (
    SELECT *,
           try_cast(regexp_extract(id_json, '^-?\d+$') AS BIGINT) AS order_id,
           try_cast(regexp_extract(doc -> '$.source.lsn', '^-?\d+$') AS BIGINT) AS lsn,
           epoch_ms(try_cast(regexp_extract(doc -> '$.source.ts_ms', '^-?\d+$') AS BIGINT))
               AS committed_at,
           if(json_type(after, 'customer_name') = 'VARCHAR', after ->> 'customer_name', NULL)
               AS customer_name,
           if(json_type(after, 'product_name') = 'VARCHAR', after ->> 'product_name', NULL)
               AS product_name,
           try_cast(regexp_extract(after -> 'quantity', '^-?\d+$') AS INTEGER) AS quantity,
           if(json_type(after, 'price') = 'VARCHAR', hex(try(from_base64(after ->> 'price'))), NULL)
               AS digits,
           make_timestamp(try_cast(regexp_extract(after -> 'order_date', '^-?\d+$') AS BIGINT))
               AS order_date
    FROM fields
), priced AS (
    SELECT *, try_cast((try_cast('0x' || digits AS UBIGINT)::HUGEINT
                        - if(digits >= '8', 1::HUGEINT << (4 * length(digits)), 0))::BIGINT * 0.01
                       AS DECIMAL(10, 2)) AS price
    FROM typed
)
SELECT msg_partition, msg_offset, broker_at, text, op, order_id, lsn, committed_at,
       customer_name, product_name, quantity, price, order_date,
       CASE WHEN text IS NULL THEN 'tombstone'
            WHEN doc IS NULL THEN 'corrupt'
            WHEN order_id IS NULL OR lsn IS NULL OR committed_at IS NULL THEN 'other'
            WHEN op = 'd' THEN 'change'
            WHEN op IN ('c', 'r', 'u') AND customer_name IS NOT NULL AND product_name IS NOT NULL
                 AND quantity IS NOT NULL AND price IS NOT NULL
                 AND (order_date IS NOT NULL OR json_type(after, 'order_date') = 'NULL')
                THEN 'change'
            ELSE 'other' END AS kind
FROM priced
