WITH weekly AS (
    SELECT product_name, date_trunc('week', order_date)::DATE AS week_start,
           sum(quantity)::BIGINT AS total_quantity, avg(price) AS avg_price
    FROM source_orders WHERE order_date IS NOT NULL
    GROUP BY product_name, week_start
)
SELECT own.*,
       coalesce(sum(past.total_quantity) FILTER (own.week_start - past.week_start = 7), 0)::BIGINT
           AS prev_week_quantity,
       coalesce(sum(past.total_quantity) FILTER (own.week_start - past.week_start <= 28), 0)::BIGINT
           AS prev_4_weeks_quantity,
       arg_max(past.avg_price, past.week_start) AS last_avg_price
FROM weekly AS own
LEFT JOIN weekly AS past
    ON past.product_name = own.product_name AND past.week_start < own.week_start
GROUP BY ALL
