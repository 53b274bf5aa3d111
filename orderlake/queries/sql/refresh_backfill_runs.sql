WITH runs AS (
    SELECT snapshot_at AS run_at, count(*) AS ingested_rows FROM order_snapshots GROUP BY 1
), gold AS (
    SELECT run_at, ingested_rows, product_name, count(*) AS orders,
           sum(price::DECIMAL(18, 2)) NOT BETWEEN 0 AND 100000 * count(*) AS is_invalid
    FROM runs JOIN order_snapshots ON snapshot_at <= run_at
    GROUP BY ALL
), judged AS (
    SELECT run_at, ingested_rows, sum(orders)::BIGINT AS silver_rows, count(*) AS gold_rows,
           count(*) FILTER (is_invalid) AS invalid_prices,
           CASE WHEN invalid_prices > 0 THEN 'gate_failed'
                WHEN gold_rows < 2 THEN 'training_failed'
                ELSE 'promoted' END AS outcome
    FROM gold
    GROUP BY run_at, ingested_rows
), given AS (
    FROM model_versions WHERE model_name = 'ProductDemandModel'
)
SELECT * REPLACE (make_timestamp(epoch_us(run_at)) AS run_at),
       coalesce(
           (SELECT coalesce(max(model_version), 0) FROM given)
               + nullif(count(*) FILTER (outcome = 'promoted') OVER (ORDER BY judged.run_at), 0),
           (SELECT max(model_version) FROM given WHERE stage = 'Production')) AS production_version
FROM judged
