SELECT msg_partition, msg_offset, kind,
       if(kind = 'change', op, NULL) AS op,
       if(kind = 'change', order_id, NULL) AS order_id,
       if(kind = 'change', lsn, NULL) AS lsn,
       if(kind = 'change', committed_at, NULL) AS committed_at,
       if(kind = 'corrupt', text, NULL) AS corrupt_text
FROM {{messages}}
