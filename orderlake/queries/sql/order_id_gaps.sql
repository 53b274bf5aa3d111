WITH gaps AS (
    SELECT lag(order_id) OVER (ORDER BY order_id) + 1 AS gap_start, order_id - 1 AS gap_end
    FROM source_orders
    QUALIFY gap_start <= gap_end
)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS missing_ids,
       count(DISTINCT order_id) AS seen_in_bronze
FROM gaps LEFT JOIN order_snapshots ON order_id BETWEEN gap_start AND gap_end
GROUP BY gap_start, gap_end
