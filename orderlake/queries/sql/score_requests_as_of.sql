SELECT request_id, row_no, avg_price, model_version, intercept + slope * avg_price AS forecast
FROM {{requested_prices}}
LEFT JOIN model_versions
    ON model_name = 'ProductDemandModel' AND epoch_us(promoted_at) <= epoch_us(received_at)
QUALIFY row_number() OVER (PARTITION BY request_id, row_no
                           ORDER BY promoted_at DESC, model_version DESC) = 1
