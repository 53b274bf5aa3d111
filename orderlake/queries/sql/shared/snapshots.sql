-- The snapshot rows, with their time in UTC and the snapshot's position.
SELECT * REPLACE (make_timestamp(epoch_us(snapshot_at)) AS snapshot_at),
       dense_rank() OVER (ORDER BY snapshot_at) AS snapshot_no,
       snapshot_at = max(snapshot_at) OVER () AS is_newest
FROM order_snapshots
