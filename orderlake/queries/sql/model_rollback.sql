WITH earlier AS (
    SELECT model_version, stage, slope, intercept, make_timestamp(epoch_us(promoted_at)) AS since,
           row_number() OVER (ORDER BY promoted_at DESC, model_version DESC) AS age
    FROM model_versions
    WHERE model_name = 'ProductDemandModel' AND since < TIMESTAMP '2025-06-23'
), restored AS (
    FROM earlier WHERE age = 2
), periods AS (
    SELECT *, row_number() OVER by_time AS period_no, lead(since) OVER by_time AS until
    FROM (FROM earlier
          UNION ALL SELECT * REPLACE (TIMESTAMP '2025-06-23' AS since, 0 AS age) FROM restored)
    WINDOW by_time AS (ORDER BY age DESC)
)
SELECT p.period_no::INTEGER AS period_no, p.model_version, p.since AS served_from,
       p.until AS served_to,
       CASE WHEN p.age IN (0, 2) THEN 'Production'
            WHEN p.age = 1 OR p.stage = 'Production' THEN 'Archived'
            ELSE p.stage END AS stage,
       count(avg_price) AS scored_rows,
       avg(p.intercept + p.slope * avg_price) AS mean_forecast,
       avg(r.intercept + r.slope * avg_price) FILTER (p.age = 1) AS corrected_mean
FROM periods p
JOIN restored r ON true
LEFT JOIN {{requested_prices}} q
    ON q.received_at >= p.since AND q.received_at < coalesce(p.until, 'infinity')
GROUP BY ALL
