WITH candidate_model AS (
    SELECT * FROM model_versions
    WHERE model_name = 'ProductDemandModel' AND stage = 'None'
    ORDER BY model_version DESC LIMIT 1
), scored AS (
    SELECT caller,
           (SELECT intercept + slope * avg_price FROM {{production_model}}) AS serving,
           (SELECT intercept + slope * avg_price FROM candidate_model) AS candidate
    FROM {{requested_prices}}
)
SELECT caller, count(*) AS scored_rows,
       avg(serving) AS current_mean, avg(candidate) AS candidate_mean,
       avg(abs(candidate - serving)) AS mean_abs_change,
       max(abs(candidate - serving)) AS max_abs_change,
       count(*) FILTER (serving < 0) AS current_negative,
       count(*) FILTER (candidate < 0) AS candidate_negative
FROM scored
WHERE serving IS NOT NULL AND candidate IS NOT NULL
GROUP BY caller
