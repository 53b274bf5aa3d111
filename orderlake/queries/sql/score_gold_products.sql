WITH model AS {{production_model}},
scored AS (
    SELECT product_name, total_quantity, avg_price,
           (SELECT intercept + slope * avg_price FROM model) AS forecast
    FROM {{source_gold}}
)
SELECT *, total_quantity - forecast AS residual, (SELECT model_version FROM model) AS model_version
FROM scored
