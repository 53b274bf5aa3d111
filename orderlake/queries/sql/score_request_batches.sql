WITH model AS {{production_model}}
SELECT request_id, row_no, avg_price,
       (SELECT intercept + slope * avg_price FROM model) AS forecast,
       (SELECT model_version FROM model) AS model_version
FROM {{requested_prices}}
