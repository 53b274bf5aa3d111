SELECT broker_at::DATE AS arrival_day, count(*) AS messages,
       count(*) FILTER (kind = 'tombstone') AS tombstones,
       count(*) FILTER (kind IN ('corrupt', 'other')) AS unusable,
       count(*) FILTER (kind = 'change' AND op <> 'd') AS checked_orders,
       count(*) FILTER (kind = 'change' AND price <= 0) AS bad_prices,
       count(*) FILTER (kind = 'change' AND quantity <= 0) AS bad_quantities,
       if(unusable + bad_prices + bad_quantities = 0, 'PASS', 'FAIL') AS status
FROM {{messages}}
GROUP BY arrival_day
