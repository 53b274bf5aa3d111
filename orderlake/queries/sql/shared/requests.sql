-- Every request once, with its status and the entries in the place of avg_price.
WITH bodies AS (
    SELECT request_id, make_timestamp(epoch_us(received_at)) AS received_at, caller,
           CASE WHEN json_valid(request_body) THEN request_body::JSON -> 'dataframe_split' END
               AS body
    FROM (SELECT DISTINCT * FROM score_requests)
), lists AS (
    SELECT *, body ->> '$.columns[*]' AS names, body -> '$.data[*]' AS data_rows,
           '$[' || list_position(names, 'avg_price') - 1 || ']' AS place
    FROM bodies
), entries AS (
    SELECT *, [json_extract(entry, place) FOR entry IN data_rows] AS prices FROM lists
)
SELECT request_id, received_at, caller, prices,
       CASE WHEN json_type(body, 'columns') IS DISTINCT FROM 'ARRAY'
                 OR json_type(body, 'data') IS DISTINCT FROM 'ARRAY' THEN 'bad_body'
            WHEN len([1 FOR name IN names IF name = 'avg_price']) <> 1 THEN 'bad_columns'
            WHEN len(data_rows) = 0
                 OR len([1 FOR entry IN data_rows IF json_array_length(entry) = len(names)])
                    < len(data_rows) THEN 'bad_shape'
            WHEN len([1 FOR price IN prices IF json_type(price) IN ('BIGINT', 'UBIGINT', 'DOUBLE')])
                 < len(prices) THEN 'bad_value'
            ELSE 'ok' END AS status
FROM entries
