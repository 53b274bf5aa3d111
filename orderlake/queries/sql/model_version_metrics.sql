WITH gold AS (
    SELECT count(*) AS product_count, var_pop(total_quantity) AS variance FROM {{source_gold}}
)
SELECT model_name, model_version, stage, (SELECT product_count FROM gold) AS product_count, mse,
       CASE WHEN (SELECT product_count FROM gold) = 1 THEN 0
            WHEN (SELECT variance FROM gold) = 0 THEN (mse = 0)::DOUBLE
            ELSE 1 - mse / (SELECT variance FROM gold) END AS r2,
       logged_mse
FROM {{version_errors}}
