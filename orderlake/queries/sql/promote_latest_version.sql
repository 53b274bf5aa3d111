WITH versions AS (
    SELECT *, max(model_version) FILTER (stage = 'None') OVER (PARTITION BY model_name) AS candidate
    FROM model_versions
)
SELECT model_name, model_version, stage AS old_stage,
       CASE WHEN model_version = candidate THEN 'Production'
            WHEN candidate IS NOT NULL AND stage = 'Production' THEN 'Archived'
            ELSE stage END AS new_stage,
       if(candidate IS NULL, 'no_candidate', 'promoted') AS outcome
FROM versions
