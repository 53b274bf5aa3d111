-- Every model version with its error on the products of the source table.
SELECT model_name, model_version, stage, v.mse AS logged_mse,
       (SELECT avg((v.intercept + v.slope * avg_price - total_quantity) ** 2) FROM {{source_gold}})
           AS mse
FROM model_versions AS v
