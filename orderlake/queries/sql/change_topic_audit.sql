WITH flagged AS (
    SELECT *,
           row_number() OVER (PARTITION BY msg_partition, kind, order_id, lsn
                              ORDER BY msg_offset) > 1 AS is_copy,
           max(lsn) OVER (PARTITION BY msg_partition, kind, order_id
                          ORDER BY msg_offset) > lsn AS is_overtaken
    FROM {{messages}}
)
SELECT msg_partition, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - messages AS missing_offsets,
       count(*) FILTER (kind = 'change') AS change_messages,
       count(*) FILTER (kind = 'tombstone') AS tombstones,
       count(*) FILTER (kind = 'corrupt') AS corrupt_messages,
       count(*) FILTER (kind = 'other') AS other_messages,
       count(*) FILTER (kind = 'change' AND is_copy) AS redelivered,
       count(*) FILTER (kind = 'change' AND is_overtaken) AS out_of_sequence
FROM flagged
GROUP BY msg_partition
