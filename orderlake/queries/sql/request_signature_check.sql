SELECT request_id, caller, status, if(status = 'ok', len(prices), NULL)::INTEGER AS row_count
FROM {{requests}}
