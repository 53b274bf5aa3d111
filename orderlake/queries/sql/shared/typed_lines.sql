-- Every export line with its six typed fields.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(json_line) THEN
                  CASE WHEN json_type(json_line) = 'OBJECT' THEN json_line::JSON END
              END AS doc
    FROM landed_orders
), texts AS (
    SELECT *,
           trim(doc ->> 'order_id', ' ') AS id_text,
           trim(doc ->> 'quantity', ' ') AS quantity_text,
           trim(doc ->> 'price', ' ') AS price_text,
           doc ->> 'order_date' AS date_text,
           regexp_extract(
               date_text,
               '^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                   || '(?:Z|([+-])(\d\d):(\d\d))?)?$',
               ['day', 'clock', 'sign', 'hours', 'minutes']) AS parts
    FROM documents
)
SELECT file_name, line_no, make_timestamp(epoch_us(landed_at)) AS landed_at, doc,
       doc IS NULL AS is_corrupt,
       try_cast(regexp_extract(id_text, '^[+-]?\d+$') AS BIGINT) AS order_id,
       if(json_type(doc, 'customer_name') = 'VARCHAR', doc ->> 'customer_name', NULL)
           AS customer_name,
       if(json_type(doc, 'product_name') = 'VARCHAR', doc ->> 'product_name', NULL) AS product_name,
       try_cast(regexp_extract(quantity_text, '^[+-]?\d+$') AS INTEGER) AS quantity,
       CASE WHEN regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(price_text AS DOUBLE))
            THEN try_cast(price_text AS DOUBLE) END AS price,
       try_cast(trim(parts.day || ' ' || parts.clock) AS TIMESTAMP)
           - to_minutes(coalesce(60 * try_cast(parts.sign || parts.hours AS INTEGER)
                                 + try_cast(parts.sign || parts.minutes AS INTEGER), 0))
           AS order_date,
       date_text IS NOT NULL AS has_order_date
FROM texts
