WITH requests AS (
    SELECT *, (SELECT serving FROM {{production_model}} AS serving) AS model FROM {{requests}}
)
SELECT request_id, if(status = 'ok', 'ok', 'rejected') AS status,
       CASE WHEN status = 'ok' THEN
           [model.intercept + model.slope * try_cast(price AS DOUBLE) FOR price IN prices]
       END AS forecasts,
       model.model_version AS model_version
FROM requests
