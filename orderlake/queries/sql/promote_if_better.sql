WITH rivals AS (
    SELECT model_name,
           max(model_version) FILTER (stage = 'Production') AS current_version,
           max(model_version) FILTER (stage = 'None') AS candidate_version,
           arg_max(mse, model_version) FILTER (stage = 'Production') AS current_mse,
           arg_max(mse, model_version) FILTER (stage = 'None') AS candidate_mse
    FROM {{version_errors}} GROUP BY model_name
)
SELECT *,
       CASE WHEN candidate_version IS NULL THEN 'no_candidate'
            WHEN current_version IS NULL OR candidate_mse < current_mse THEN 'promote'
            ELSE 'keep' END AS decision,
       if(decision = 'promote', candidate_version, current_version) AS production_version
FROM rivals
