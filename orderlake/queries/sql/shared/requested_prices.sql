-- Every data row of every sound request.
SELECT request_id, received_at, caller,
       generate_subscripts(prices, 1)::INTEGER AS row_no, unnest(prices)::DOUBLE AS avg_price
FROM {{requests}}
WHERE status = 'ok'
