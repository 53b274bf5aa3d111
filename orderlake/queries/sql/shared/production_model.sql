-- The version that serves.
SELECT * FROM model_versions
WHERE model_name = 'ProductDemandModel' AND stage = 'Production'
ORDER BY model_version DESC LIMIT 1
