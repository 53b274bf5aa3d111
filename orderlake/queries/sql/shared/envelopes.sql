-- Every message with its text, and with that text as JSON if it is an object.
SELECT msg_partition, msg_offset, make_timestamp(epoch_us(broker_at)) AS broker_at, text,
       CASE WHEN json_valid(text) THEN
           CASE WHEN json_type(text) = 'OBJECT' THEN text::JSON END
       END AS doc
FROM (SELECT *, decode(msg_value) AS text FROM order_changes)
